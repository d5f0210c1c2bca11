import contextlib
import io

import pytest
from pyspark.sql import functions as F

from builders import uid, write_sources
from tillstar.plans import analytics, audits, reports, star
from tillstar.plans.warehouse import KeyViolation, Warehouse, check_fact
from tillstar.sources.tables import read_sources


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sources"))
    write_sources(spark, folder)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    version = warehouse.publish(read_sources(spark, folder))
    return folder, warehouse, version


def test_fact_is_quarantined(built):
    _folder, warehouse, _version = built
    fact = warehouse.table("orders_table")
    assert fact.columns == ["date_uuid", "user_uuid", "card_number", "store_code", "product_code", "product_quantity"]
    assert fact.count() == 6
    assert dict(fact.dtypes)["product_quantity"] == "smallint"
    keys = {r.date_uuid for r in fact.collect()}
    assert uid(203) in keys  # upper-case key conformed and matched


def test_table_and_key_reports(built):
    _folder, warehouse, _version = built
    report = {r.table_name: (r.row_count, r.rejected_rows) for r in warehouse.table("table_report").collect()}
    assert report["orders_table"] == (6, 4)
    assert report["dim_users"] == (2, 3)  # uuid 3 held by two rows; one malformed id
    assert report["dim_date_times"] == (5, 0)
    keys = {(r.table_name, r.column_name): r for r in warehouse.table("key_report").collect()}
    assert len(keys) == 10
    assert keys[("dim_users", "user_uuid")].duplicate_keys == 1
    assert keys[("dim_users", "user_uuid")].null_rows == 1
    assert keys[("orders_table", "user_uuid")].orphan_rows == 2
    assert keys[("orders_table", "date_uuid")].null_rows == 1
    assert keys[("orders_table", "card_number")].null_rows == 1
    assert keys[("dim_users", "user_uuid")].referenced_table is None


def test_rejects_record_rules_and_keys(built):
    _folder, warehouse, _version = built
    rejects = warehouse.table("rejects")
    rules = {(r.table_name, r.column_name, r.rule): r.rows for r in rejects.groupBy("table_name", "column_name", "rule").agg(F.sum("rows").alias("rows")).collect()}
    assert rules[("orders_table", "product_quantity", "smallint")] == 1
    assert rules[("orders_table", "card_number", "digits")] == 1
    assert rules[("dim_users", "user_uuid", "uuid")] == 1
    assert rules[("dim_users", "user_uuid", "duplicate_key")] == 2
    assert rules[("orders_table", "user_uuid", "orphan")] == 2


def test_reports_over_snapshot(built):
    _folder, warehouse, _version = built
    star = warehouse.tables()
    months = reports.months_by_sales(star).collect()
    # A month whose only line has a null value sorts first (nulls first, descending).
    assert [(r.month, r.total_sales) for r in months] == [("10", None), ("1", 40.0), ("2", 11.0)]
    per_month = [r.month for r in reports.sales_per_month(star).collect()]
    assert per_month == ["1", "10", "2"]
    share = {r.store_type: r.percentage_total for r in reports.store_type_share(star).collect()}
    assert share["Web Portal"] == pytest.approx(20 / 51 * 100)
    assert sum(v for v in share.values() if v is not None) == pytest.approx(100.0)
    channel = {r.locality_group: (r.product_quantity_count, r.number_of_sales) for r in reports.online_vs_offline(star).collect()}
    # The 40000 quantity does not fit 16 bits, so it is null and adds nothing.
    assert channel == {"web": (2, 2), "Offline": (10, 4)}
    germany = {r.store_type: r.total_sales for r in reports.store_type_sales_in_country(star).collect()}
    assert germany == {"Local": 20.0, "Outlet": 1.0}
    assert reports.store_type_sales_in_country(star, "de").count() == 0
    staff = {r.country_code: r.total_staff for r in reports.staff_per_country(star).collect()}
    assert staff == {"DE": 49, "GB": 20}
    speed = reports.sales_speed(star).collect()
    assert [r.year for r in speed] == [2021, 2020]
    # 2020: from 5 Jan 10:00 to 6 Feb 12:30 over two gaps.
    assert speed[1].actual_time_taken == "385 hours, 15 minutes, 00 seconds"


def test_gaps_match_their_mean(built, spark):
    _folder, warehouse, _version = built
    star = warehouse.tables()
    gaps = analytics.sale_gaps(star).collect()
    by_year = {}
    for r in gaps:
        by_year.setdefault(r.year, []).append(r)
    stamps = sorted(r.complete_timestamp for r in by_year[2020])
    expected = [int((b - a).total_seconds()) for a, b in zip(stamps, stamps[1:])] + [None]
    assert [r.gap_seconds for r in sorted(by_year[2020], key=lambda r: r.complete_timestamp)] == expected


def test_gaps_of_equal_times_hours_and_years(spark):
    rows = [("a", "2020-01-01 09:00:00"), ("b", "2020-01-01 09:00:00"), ("c", "2020-01-01 09:00:07"), ("d", "2020-03-01 00:00:00"), ("e", "2020-12-31 23:59:59"), ("f", "2021-01-01 00:00:00")]
    moments = spark.createDataFrame(rows, "date_uuid string, t string").selectExpr("date_uuid", "cast(t as timestamp_ntz) complete_timestamp")
    gaps = {r.date_uuid: r.gap_seconds for r in analytics.sale_gaps({"dim_date_times": moments}).collect()}
    assert gaps == {"a": 0, "b": 7, "c": 5151593, "d": 26438399, "e": None, "f": None}


def test_snapshot_without_orders_has_no_rows(spark, tmp_path):
    folder = write_sources(spark, str(tmp_path / "sources"))
    sources = read_sources(spark, folder)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.publish(sources | {"orders_table": sources["orders_table"].limit(0)})
    assert warehouse.table("orders_table").count() == 0
    assert warehouse.table("sales_lines").count() == 0
    assert reports.months_by_sales(warehouse.tables()).count() == 0
    assert warehouse.table("dim_users").count() == 2


def test_primary_key_violations_and_orphans(built, spark):
    folder, warehouse, _version = built
    star = warehouse.tables()
    violations = {(r.table_name, r.key_value): (r.row_count, r.distinct_rows) for r in audits.primary_key_violations(star).collect()}
    assert violations[("dim_users", uid(3))] == (2, 2)
    assert violations[("dim_date_times", uid(204))] == (2, 1)
    orphans = {(r["index"], r.column_name): r.value for r in audits.orphan_orders(read_sources(spark, folder)["orders_table"], warehouse.checked_lines(_version)).collect()}
    assert orphans == {(6, "user_uuid"): uid(3), (7, "user_uuid"): uid(9)}


def test_strict_mode_refuses_to_publish(spark, built, tmp_path):
    folder, _warehouse, _version = built
    strict = Warehouse(spark, str(tmp_path / "strict"), quarantine=False)
    with pytest.raises(KeyViolation):
        strict.publish(read_sources(spark, folder))
    assert strict.current_version() is None


def test_republish_gives_identical_snapshot(spark, built):
    folder, warehouse, version = built
    again = warehouse.publish(read_sources(spark, folder))
    assert warehouse.current_version() == again != version
    for table in ("orders_table", "dim_users", "sales_lines", "rejects"):
        first = warehouse.table(table, version)
        second = warehouse.table(table, again)
        assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_snapshot_tables_as_sql_views(spark, built):
    _folder, warehouse, _version = built
    names = warehouse.register_views(prefix="shop_")
    assert "shop_sales_lines" in names and "shop_orders_table" in names
    lines = spark.sql("SELECT count(*) AS n FROM shop_sales_lines").first().n
    assert lines == warehouse.table("orders_table").count()


def test_rows_with_a_key_of_their_own_are_not_grouped(spark):
    rows = [(uid(i), i) for i in range(50)] + [(uid(7), 7), (uid(8), 80), (None, 1)]
    staged = spark.createDataFrame(rows, "date_uuid string, n int")
    repeated = star.repeated_hashes(staged, "date_uuid")
    keyed = star.key_dimension(staged, "date_uuid", repeated)
    assert {(r.date_uuid, r["_rows"], r["_copies"]) for r in keyed.by_key.collect()} == {(uid(7), 1, 2), (uid(8), 2, 2)}
    assert sorted(r.n for r in keyed.kept.collect()) == [i for i in range(50) if i != 8]
    assert sorted(r.n for r in keyed.conflicting_rows(keyed.conflicting_keys).collect()) == [8, 80]


def test_the_fact_stays_in_place_for_short_dimensions(spark, built):
    _folder, warehouse, version = built
    tables = warehouse.tables(version)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        checked = check_fact(tables["orders_table"], tables)
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            checked.explain()
        assert "SortMergeJoin" not in out.getvalue()
        assert checked.where("reject_rule IS NULL").count() == tables["orders_table"].count()
        assert {r.date_uuid for r in checked.collect()} == {r.date_uuid for r in tables["orders_table"].collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
