"""Lost order lines, their causes and their rescue. All rows are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest
from builders import source_rows, store_body, uid
from tillstar import jobs
from tillstar.sources.tables import RAW_SCHEMAS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The small sources, with stores and times that loads drop and that order lines name."""
    rows, t0 = source_rows(), dt.datetime(2023, 3, 1, 9)
    rows["store_responses"] += [
        # Two numbers answer with one code and agree on the country only; both replies lack a usable date.
        (7, 1, 200, t0, store_body("LO-7", "Town", "Local", "DE", opening="soon")),
        (8, 1, 200, t0, store_body("LO-7", "Town", "Outlet", "DE", opening="soon")),
        (9, 1, 200, t0, store_body("OL-9", "Town", "Local", "US", opening="soon")),
        (9, 1, 200, t0 + dt.timedelta(days=1), store_body("LO-9", "NULL", "NULL", "US")),
    ]
    rows["date_events"] += [("08:00:00", "1", "2020", "5", "Morning", uid(210)), ("08:00:01", "1", "2020", "5", "Morning", uid(210))]
    sound = {"date": uid(201), "user": uid(1), "card": "1001", "store": "AB-1", "product": "P1-1"}
    for index, changes in enumerate(
        [{"store": "LO-7"}, {"store": "LO-9"}, {"store": "OL-9"}, {"date": uid(210)}, {"product": "ZZ-9", "date": uid(299)}, {"product": "P1-1 "}], 20
    ):
        k = sound | changes
        rows["orders_table"].append((index, k["date"], None, None, k["user"], k["card"], k["store"], k["product"], None, 3))
    path = str(tmp_path_factory.mktemp("lost"))
    for name, table in rows.items():
        spark.createDataFrame(table, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def test_causes(spark, folder):
    found = {(r.column_name, r.cause): (r.lines, r.sole_lines, r.sole_units) for r in jobs.lost_sales_causes(spark, folder).collect()}
    assert found == {
        ("store_code", "dropped"): (3, 3, 9),
        ("date_uuid", "conflicting"): (1, 1, 3),
        ("date_uuid", "unknown"): (1, 0, 0),
        ("date_uuid", "missing"): (1, 1, 1),
        ("product_code", "unknown"): (1, 0, 0),
        ("product_code", "malformed"): (1, 1, 3),
        ("card_number", "malformed"): (1, 1, 1),
        ("user_uuid", "conflicting"): (1, 1, 1),
        ("user_uuid", "unknown"): (1, 1, 1),
    }


def test_rescued_lines(spark, folder):
    rows = jobs.rescue_lost_sales(spark, folder).collect()
    fact = jobs.conform_star(spark, folder)
    assert Counter(tuple(r[c] for c in fact.columns) for r in rows if not r.rescued) == Counter(map(tuple, fact.collect()))
    rescued = {(r.store_code, r.date_uuid, r.user_uuid, r.product_code): (r.complete_timestamp, r.store_type, r.country_code, r.product_price) for r in rows if r.rescued}
    ten = dt.datetime(2020, 1, 5, 10)
    assert rescued == {
        ("LO-7", uid(201), uid(1), "P1-1"): (ten, None, "DE", 10.0),
        ("LO-9", uid(201), uid(1), "P1-1"): (ten, None, "US", 10.0),
        # Only an earlier reply has this code, so nothing is known of the store.
        ("OL-9", uid(201), uid(1), "P1-1"): (ten, None, None, 10.0),
        ("AB-1", uid(210), uid(1), "P1-1"): (None, "Local", "DE", 10.0),
        ("AB-1", uid(299), uid(1), "ZZ-9"): (None, "Local", "DE", None),
        ("AB-1", uid(201), uid(3), "P1-1"): (ten, "Local", "DE", 10.0),
        ("AB-1", uid(201), uid(9), "P1-1"): (ten, "Local", "DE", 10.0),
    }


def test_no_line_is_lost(spark, tmp_path):
    rows = source_rows()
    rows["orders_table"] = rows["orders_table"][:4]
    for name, table in rows.items():
        spark.createDataFrame(table, RAW_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.lost_sales_causes(spark, str(tmp_path)).count() == 0
    assert [r.rescued for r in jobs.rescue_lost_sales(spark, str(tmp_path)).collect()] == [False] * 4
