"""The flat sales table's layout. All rows are made up for the tests."""

import contextlib
import datetime as dt
import glob
import io
import random

import pyarrow.parquet as pq
from tillstar.plans import flat
from tillstar.plans.star import FACT_COLUMNS


def test_a_filter_on_one_country_or_period_opens_few_files(spark, scratch_dir):
    rng = random.Random(1)
    rows = [(rng.choice(["DE", "GB", "US"] + ["GB"] * 5), dt.datetime(2000, 1, 1) + dt.timedelta(hours=rng.randrange(200_000))) for _ in range(4000)]
    lines = spark.createDataFrame(rows, "store_country_code string, complete_timestamp timestamp_ntz").repartition(4)
    flat.clustered(lines, 40).write.parquet(f"{scratch_dir}/flat")
    spans = []
    for path in glob.glob(f"{scratch_dir}/flat/*.parquet"):
        if pq.read_metadata(path).num_rows:
            columns = pq.read_table(path).to_pydict()
            spans.append([(min(values), max(values)) for values in columns.values()])
    assert len(spans) >= 30
    assert sum(low <= "DE" <= high for (low, high), _ in spans) <= 0.25 * len(spans)
    year = (dt.datetime(2005, 1, 1), dt.datetime(2006, 1, 1))
    assert sum(low <= year[1] and high >= year[0] for _, (low, high) in spans) <= 0.3 * len(spans)
    assert spark.read.parquet(f"{scratch_dir}/flat").count() == len(rows)


def test_names_are_joined_without_moving_the_lines(spark):
    lines = spark.createDataFrame([], ", ".join(f"{c} string" for c in (
        *FACT_COLUMNS, "complete_timestamp", "user_country", "card_provider", "store_type", "locality", "store_country", "category", "product_price",
    )) + ", line_pence long")
    names = spark.createDataFrame([("P1-1", "Mug")], "product_code string, product_name string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            flat.flat_sales({"sales_lines": lines, "dim_products": names}).explain("extended")
        assert "SortMergeJoin" not in out.getvalue()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
