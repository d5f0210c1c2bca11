"""Physical plans: reports and cleaning jobs stay in the JVM (no Python
evaluation), filters and column pruning reach the Parquet scan, and a
restarted snapshot build skips tables it already committed."""

import contextlib
import io
import os

import pytest

from tillstar import jobs
from tillstar.plans.reports import BUSINESS_REPORTS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    [*BUSINESS_REPORTS, "load_legacy_users", "load_card_details", "load_store_details", "load_products",
     "load_orders", "load_date_events", "parse_dates", "customer_spend", "top_products_by_category"],
)
def test_no_python_in_plan(spark, data_dir, name):
    plan = formatted_plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_filter_and_columns_reach_the_scan(spark, data_dir):
    plan = formatted_plan(jobs.store_type_sales_in_country(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(store_country,DE)" in plan
    assert "PartitionFilters: [isnotnull(keys_ok" in plan
    read = next(line for line in plan.splitlines() if line.startswith("ReadSchema:"))
    fields = read.split("struct<", 1)[1].rstrip(">").split(",")
    assert sorted(fields) == ["line_pence:bigint", "store_country:string", "store_type:string"]


def test_restart_skips_committed_tables(spark, tmp_path):
    from builders import write_sources
    from tillstar.plans.warehouse import WRITTEN_TABLES, Warehouse
    from tillstar.sources.tables import read_sources

    folder = str(tmp_path / "sources")
    write_sources(spark, folder)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    version = warehouse.publish(read_sources(spark, folder), version="nightly")
    marks = {
        t: os.stat(f"{warehouse.snapshot_dir(version)}/{t}/_SUCCESS").st_mtime_ns for t in WRITTEN_TABLES
    }
    warehouse.publish(read_sources(spark, folder), version="nightly")
    again = {t: os.stat(f"{warehouse.snapshot_dir(version)}/{t}/_SUCCESS").st_mtime_ns for t in WRITTEN_TABLES}
    assert again == marks
    assert warehouse.current_version() == "nightly"
