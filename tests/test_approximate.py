"""Approximate queries against exact answers computed from the same snapshot."""

from pyspark.sql import functions as F

from tillstar import jobs


def test_approx_monthly_customers_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {(r.year, r.month): (r.customers, r.lines) for r in jobs.monthly_active_customers(spark, folder).collect()}
    approx = {(r.year, r.month): (r.approx_customers, r.lines) for r in jobs.approx_monthly_customers(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for key, (customers, lines) in exact.items():
        estimate, approx_lines = approx[key]
        assert approx_lines == lines
        assert abs(estimate - customers) <= 0.05 * customers


def test_approx_median_gap_rank_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    gaps = jobs.sale_gaps(spark, folder).filter(F.col("gap_seconds").isNotNull())
    by_year = {}
    for r in gaps.select("year", "gap_seconds").collect():
        by_year.setdefault(r.year, []).append(r.gap_seconds)
    medians = {r.year: r for r in jobs.approx_median_gap(spark, folder).collect()}
    for year, values in by_year.items():
        row = medians[year]
        assert row.gaps == len(values)
        v = row.median_gap_seconds
        assert sum(1 for x in values if x <= v) >= 0.49 * len(values)
        assert sum(1 for x in values if x >= v) >= 0.49 * len(values)


def test_approx_top_products_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    phi = 0.001
    fact = jobs.conform_star(spark, folder)
    exact = {r.product_code: r.units for r in fact.groupBy("product_code").agg(F.sum("product_quantity").alias("units")).collect()}
    total = sum(v or 0 for v in exact.values())
    found = {r.product_code: r.est_units for r in jobs.approx_top_products(spark, folder).collect()}
    for code, units in exact.items():
        units = units or 0
        if units >= phi * total:
            assert code in found
        if code in found:
            assert units >= 0.9 * phi * total
            assert abs(found[code] - units) <= 0.0001 * total


def test_sale_gaps_mean_equals_sales_speed(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    gaps = jobs.sale_gaps(spark, folder).groupBy("year").agg(F.avg("gap_seconds").alias("mean")).collect()
    from tillstar.functions import dates

    means = spark.createDataFrame([(r.year, r.mean) for r in gaps], "year int, mean double")
    rendered = {r.year: r.t for r in means.select("year", dates.format_duration(F.col("mean")).alias("t")).collect()}
    speed = {r.year: r.actual_time_taken for r in jobs.sales_speed(spark, folder).collect()}
    assert rendered == speed


def test_column_type_audit_and_report_run(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    audit = jobs.column_type_audit(spark, folder).collect()
    assert audit and all(r.type_matches for r in audit)
    run = jobs.report_run(spark, folder)
    names = {r.report for r in run.select("report").distinct().collect()}
    assert len(names) == 10


def test_preview_rows_are_table_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    preview = jobs.preview_rows(spark, folder)
    table = jobs.load_orders(spark, folder)
    assert preview.count() == 5
    full = spark.read.parquet(f"{folder}/orders_table.parquet")
    assert preview.exceptAll(full).count() == 0
    assert table.count() == full.count()
