"""Each job with a DuckDB statement in ``reference_sql`` must return the same
rows (as a multiset, floats to six decimals) as that statement over the same
source tables."""

import datetime as dt
import decimal
from collections import Counter

import duckdb
import pytest

from tillstar import jobs
from tillstar.plans.reference_sql import REFERENCE_SQL
from tillstar.sources.tables import LATER_DELIVERIES, SOURCE_TABLES

SCALES = ["sf0.01", "odd"]


def normalize(value):
    if isinstance(value, float | decimal.Decimal):
        rounded = round(float(value), 6)
        return 0.0 if rounded == 0 else rounded
    if isinstance(value, dt.datetime | dt.date):
        return value.isoformat()
    return value


def canonical(rows):
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=repr)


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for table in [*SOURCE_TABLES, *LATER_DELIVERIES]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, scale, name):
    folder, con = scale
    expected = con.execute(REFERENCE_SQL[name])
    expected_columns = [d[0] for d in expected.description]
    expected_rows = canonical(expected.fetchall())
    result = getattr(jobs, name)(spark, folder)
    assert result.columns == expected_columns
    got = canonical(tuple(r) for r in result.collect())
    missing = list((Counter(expected_rows) - Counter(got)).elements())[:5]
    extra = list((Counter(got) - Counter(expected_rows)).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
