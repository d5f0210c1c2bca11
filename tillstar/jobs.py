"""Runnable jobs: one function per job, each taking a SparkSession and the
folder that holds the six source tables (one Parquet file each).

Cleaning and profiling jobs read the sources directly. Reports read the
warehouse snapshot published from those sources in the current Spark
application (``session_warehouse``), built once on first use, so a series of
reports pays for extraction, cleaning and key checks only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans import (
    analytics,
    audits,
    card_trips,
    conflicts,
    customers,
    flat,
    forecast,
    history,
    identity,
    lost_sales,
    refresh,
    reports,
    sized_texts,
    upserts,
)
from tillstar.plans.loads import CLEANERS, STAGING_NAMES
from tillstar.plans.star import DIMENSIONS, FOREIGN_KEYS
from tillstar.plans.warehouse import publish_from, session_warehouse
from tillstar.sources.sinks import read_version, replace_parquet_table
from tillstar.sources.storage import shared_work_dir
from tillstar.sources.tables import read_source, read_sources, stream_path
from tillstar.streaming import events as event_streams
from tillstar.streaming import orders as order_streams
from tillstar.streaming import timed_orders as timed_streams


def _star(spark: SparkSession, source_dir: str) -> Mapping[str, DataFrame]:
    warehouse = session_warehouse(spark, source_dir)
    return warehouse.tables(warehouse.session_version)


def _tables_dir(spark: SparkSession, source_dir: str) -> str:
    """Folder for the tables that jobs keep for one source folder within this application."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_work_dir(spark)}/tillstar-tables/{spark.sparkContext.applicationId}/{digest}"


def _cleaned(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    """Clean a source, write its staging table and its rejected rows with their reasons, and return the kept rows.

    The staging table holds both kinds of rows, so that cleaning runs once.
    """
    root = f"{_tables_dir(spark, source_dir)}/{STAGING_NAMES[source]}"
    cleaned = CLEANERS[source](read_source(spark, source_dir, source))
    staged = cleaned.over(read_version(spark, f"{root}/staged", replace_parquet_table(cleaned.checked, f"{root}/staged")))
    replace_parquet_table(staged.rejects, f"{root}/rejects")
    return staged.kept


# Cleaning jobs: the staging table each load writes.


def load_legacy_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cleaned(spark, source_dir, "legacy_users")


def load_card_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cleaned(spark, source_dir, "card_details")


def load_store_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cleaned(spark, source_dir, "store_responses")


def load_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cleaned(spark, source_dir, "product_catalog")


def load_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cleaned(spark, source_dir, "orders_table")


def load_orders_from_database(
    spark: SparkSession, url: str, properties: dict[str, str], table: str = "orders_table", partitions: int = 8
) -> DataFrame:
    """The orders load reading a database table in ``partitions`` parallel
    ranges of ``index`` instead of a file."""
    from tillstar.sources.jdbc import jdbc_scan

    return CLEANERS["orders_table"](jdbc_scan(spark, url, table, properties, "index", partitions)).kept


def load_products_from_uri(spark: SparkSession, uri: str) -> DataFrame:
    """The products load reading the product file named by ``uri`` (CSV with
    a header, all text; the reader follows the extension)."""
    from tillstar.sources.files import read_uri
    from tillstar.sources.tables import RAW_SCHEMAS

    columns = [f.name for f in RAW_SCHEMAS["product_catalog"].fields]
    raw = read_uri(spark, uri, columns).withColumn("index", F.col("index").try_cast("long"))
    return CLEANERS["product_catalog"](raw).kept


def load_date_events_from_uri(spark: SparkSession, uri: str) -> DataFrame:
    """The sale-time load reading the JSON file named by ``uri``, as records
    or as a column-keyed object."""
    from tillstar.sources.files import read_uri
    from tillstar.sources.tables import RAW_SCHEMAS

    columns = [f.name for f in RAW_SCHEMAS["date_events"].fields]
    return CLEANERS["date_events"](read_uri(spark, uri, columns)).kept


def load_card_details_from_pdfs(spark: SparkSession, folder: str, extractor) -> DataFrame:
    """The card load over every page of every PDF in ``folder``, with the
    caller's table extractor."""
    from tillstar.sources.pdf import pdf_table_scan

    columns = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"]
    pages = pdf_table_scan(spark, folder, columns, extractor).drop("path")
    return CLEANERS["card_details"](pages).kept


def load_store_details_from_api(
    spark: SparkSession, endpoint: str, count: int, raw_path: str, headers: dict[str, str] | None = None, **fetch
) -> DataFrame:
    """Fetch stores ``0..count-1`` (only ids without an earlier success at
    ``raw_path``), append every raw response to ``raw_path`` once, then clean
    the stores from the stored responses, so the API is never called twice
    for one result."""
    from tillstar.sources import rest
    from tillstar.sources.storage import path_exists

    earlier = spark.read.parquet(raw_path) if path_exists(spark, f"{raw_path}/_SUCCESS") else None
    todo = rest.ids_to_fetch(spark, count, earlier)
    rest.fetch_responses(spark, endpoint, todo, headers, **fetch).write.mode("append").parquet(raw_path)
    return CLEANERS["store_responses"](spark.read.parquet(raw_path)).kept


def load_date_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cleaned(spark, source_dir, "date_events")


def store_fetch_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillstar.sources.rest import fetch_outcomes

    return fetch_outcomes(read_source(spark, source_dir, "store_responses"))


# Warehouse build and its reports.


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a whole new snapshot from the sources and report its tables'
    row counts and rejected rows. A build of the same files that was stopped
    goes on where it ended."""
    warehouse = session_warehouse(spark, source_dir, build=False)
    with warehouse._lock:
        version = publish_from(warehouse, source_dir)
    return warehouse.table("table_report", version)


def conform_star(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)["orders_table"]


def report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ten business reports over the published snapshot, in turn, as
    (report, row as JSON)."""
    star = _star(spark, source_dir)
    parts = []
    for name, report in reports.BUSINESS_REPORTS.items():
        result = report(star)
        parts.append(
            result.select(
                F.lit(name).alias("report"),
                F.to_json(F.struct(*result.columns)).alias("row"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stores_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stores_per_country(_star(spark, source_dir))


def stores_per_locality(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stores_per_locality(_star(spark, source_dir))


def months_by_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.months_by_sales(_star(spark, source_dir))


def sales_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_per_month(_star(spark, source_dir))


def online_vs_offline(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.online_vs_offline(_star(spark, source_dir))


def store_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_type_share(_star(spark, source_dir))


def sales_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_year_month(_star(spark, source_dir))


def staff_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.staff_per_country(_star(spark, source_dir))


def store_type_sales_in_country(spark: SparkSession, source_dir: str, country: str = "DE") -> DataFrame:
    return reports.store_type_sales_in_country(_star(spark, source_dir), country)


def sales_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_speed(_star(spark, source_dir))


def sales_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_country_month(_star(spark, source_dir))


def store_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.store_sales_summary(_star(spark, source_dir))


def top_products_by_category(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return analytics.top_products_by_category(_star(spark, source_dir), k)


def customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_spend(_star(spark, source_dir))


def sales_by_time_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_time_period(_star(spark, source_dir))


def sales_by_card_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_card_provider(_star(spark, source_dir))


def sales_by_customer_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_customer_country(_star(spark, source_dir))


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_sales(_star(spark, source_dir))


def weight_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.weight_category_sales(_star(spark, source_dir))


def removed_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.removed_product_sales(_star(spark, source_dir))


def category_sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_sales_by_year(_star(spark, source_dir))


def first_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.first_purchase_cohorts(_star(spark, source_dir))


def country_store_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.country_store_type_share(_star(spark, source_dir))


def sales_channel_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_channel_by_year(_star(spark, source_dir))


def staff_per_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.staff_per_store_type(_star(spark, source_dir))


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_active_customers(_star(spark, source_dir))


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_monthly_customers(_star(spark, source_dir))


def new_customers_by_join_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.new_customers_by_join_month(_star(spark, source_dir))


def expired_card_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.expired_card_sales(_star(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.basket_size_distribution(_star(spark, source_dir))


def year_over_year_month_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.year_over_year_month_sales(_star(spark, source_dir))


def running_sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.running_sales_by_year(_star(spark, source_dir))


def sale_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sale_gaps(_star(spark, source_dir))


def approx_median_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_median_gap(_star(spark, source_dir))


def store_sales_cadence(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.store_sales_cadence(_star(spark, source_dir))


def sales_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_by_weekday_hour(_star(spark, source_dir))


def load_rejects_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.load_rejects_summary(_star(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str, phi: float = 0.001) -> DataFrame:
    return analytics.approx_top_products(_star(spark, source_dir), phi)


def products_bought_together(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return customers.products_bought_together(_star(spark, source_dir), k)


def flat_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all sale lines as one flat table, in order of store country and time."""
    root = f"{_tables_dir(spark, source_dir)}/flat_sales"
    return read_version(spark, root, replace_parquet_table(flat.clustered(flat.flat_sales(_star(spark, source_dir))), root))


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.sales_forecast(_star(spark, source_dir))


def expire_customers(spark: SparkSession, source_dir: str, years: int = 6) -> DataFrame:
    """Write the users, and the rows that loads and key checks rejected, without the
    personal cells of customers inactive for ``years``; returns the users.

    Earlier copies stay where they are: this library deletes no files of earlier runs.
    """
    star, root = _star(spark, source_dir), f"{_tables_dir(spark, source_dir)}/erased"
    users = read_version(spark, f"{root}/dim_users", replace_parquet_table(customers.expire_customers(star, years), f"{root}/dim_users"))
    expired = users.where("expired")
    for name, row in (("load_rejects", "row"), ("rejects", "value")):
        replace_parquet_table(customers.erase_rejected_rows(star[name], row, expired), f"{root}/{name}")
    return users


def impossible_card_trips(spark: SparkSession, source_dir: str, max_kmh: float = 900.0) -> DataFrame:
    return card_trips.impossible_card_trips(_star(spark, source_dir), max_kmh)


def lost_sales_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each order line that the star lacks with its broken keys and their causes; returns what each cause costs."""
    warehouse, root = session_warehouse(spark, source_dir), f"{_tables_dir(spark, source_dir)}/lost_lines"
    version = warehouse.session_version
    lines = lost_sales.lost_lines_with_causes(warehouse.checked_lines(version), warehouse.table("key_counts", version), read_sources(spark, source_dir))
    return lost_sales.lost_sales_causes(read_version(spark, root, replace_parquet_table(lines, root)))


def rescue_lost_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the dimensions with stand-in rows for keys they lack, and the order
    lines without a key; returns all other lines."""
    warehouse, root = session_warehouse(spark, source_dir), f"{_tables_dir(spark, source_dir)}/rescued"
    checked = warehouse.checked_lines(warehouse.session_version)
    lost, star = lost_sales.lost_lines(checked), _star(spark, source_dir)
    dims = {}
    for dim, rows in lost_sales.mended_rows(read_sources(spark, source_dir)).items():
        table = lost_sales.with_stand_ins(star[dim], DIMENSIONS[dim][1], lost, rows)
        dims[dim] = read_version(spark, f"{root}/{dim}", replace_parquet_table(table, f"{root}/{dim}"))
    without_key = F.greatest(*[F.col(column).isNull() for column, _ in FOREIGN_KEYS])
    replace_parquet_table(lost.where(without_key).select("index", *star["orders_table"].columns), f"{root}/rejects")
    return lost_sales.rescued_sales(checked, dims)


def conform_star_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the dimensions with texts that fit sized columns, and every failing value; returns each column's width."""
    star, root = _star(spark, source_dir), f"{_tables_dir(spark, source_dir)}/sized_texts"
    for table in sized_texts.TEXT_COLUMNS:
        replace_parquet_table(sized_texts.fit_texts(star[table], table), f"{root}/{table}")
        replace_parquet_table(sized_texts.failing_texts(star[table], table), f"{root}/failing/{table}")
    return sized_texts.text_widths(star)


# Audits and profiles.


def source_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.source_inventory(read_sources(spark, source_dir))


def key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.key_audit(_star(spark, source_dir))


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.primary_key_violations(_star(spark, source_dir))


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = session_warehouse(spark, source_dir)
    return audits.orphan_orders(read_source(spark, source_dir, "orders_table"), warehouse.checked_lines(warehouse.session_version))


def rule_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.rule_rejects(_star(spark, source_dir))


def column_type_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.column_type_audit(_star(spark, source_dir))


def max_length_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.max_length_profile(_star(spark, source_dir))


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.exact_duplicate_rows(read_sources(spark, source_dir))


def near_duplicate_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.near_duplicate_users(read_sources(spark, source_dir))


def row_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.row_accounting(_star(spark, source_dir))


def preview_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    return audits.preview_rows(read_sources(spark, source_dir, ["orders_table"]), n)


def product_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.product_weights(read_sources(spark, source_dir))


def normalize_user_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.normalize_user_names(read_sources(spark, source_dir))


def card_expiry_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.card_expiry_dates(read_sources(spark, source_dir))


def clean_card_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.clean_card_numbers(read_sources(spark, source_dir))


def staff_digits(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.staff_digits(read_sources(spark, source_dir))


def product_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.product_prices(read_sources(spark, source_dir))


def canonical_uuids(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.canonical_uuids(read_sources(spark, source_dir))


def removed_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.removed_flags(read_sources(spark, source_dir))


def code_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.code_shapes(read_sources(spark, source_dir))


def null_sentinel_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.null_sentinel_profile(read_sources(spark, source_dir))


def parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.parse_dates(read_sources(spark, source_dir))


def card_reuse(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, later = (read_source(spark, source_dir, name) for name in ("orders_table", "later_orders"))
    return conflicts.card_reuse(conflicts.current_lines(orders, later))


def store_code_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return conflicts.store_code_conflicts(*(read_source(spark, source_dir, name) for name in ("store_responses", "store_refetches")))


# Merges and identity resolution.


def upsert_store_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return upserts.merge_store_details(spark, f"{_tables_dir(spark, source_dir)}/merged_stores", read_source(spark, source_dir, "store_responses"))


def upsert_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return upserts.merge_users(spark, f"{_tables_dir(spark, source_dir)}/merged_users", read_source(spark, source_dir, "legacy_users"))


def store_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge both tables of store replies into the stored history, one after the other, and return all versions."""
    kept = history.StoreHistory(spark, f"{_tables_dir(spark, source_dir)}/store_history")
    kept.merge(read_source(spark, source_dir, "store_responses"), run=0)
    kept.merge(read_source(spark, source_dir, "store_refetches"), run=1)
    return kept.versions()


def _refreshed_star(spark: SparkSession, source_dir: str) -> refresh.RefreshedStar:
    """The published star after taking in the later order lines and store replies."""
    warehouse = session_warehouse(spark, source_dir)
    version = warehouse.session_version
    star = refresh.RefreshedStar(spark, f"{warehouse.snapshot_dir(version)}/refreshed", warehouse.tables(version), warehouse.checked_lines(version))
    store_history(spark, source_dir)
    stores = history.StoreHistory(spark, f"{_tables_dir(spark, source_dir)}/store_history").current()
    star.refresh("later deliveries", read_source(spark, source_dir, "later_orders"), stores)
    return star


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the later order lines and store replies into the published star; returns its fact."""
    return _refreshed_star(spark, source_dir).tables()["orders_table"]


def sales_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    star, warehouse = _refreshed_star(spark, source_dir), session_warehouse(spark, source_dir)
    return refresh.sales_restatement(warehouse.checked_lines(warehouse.session_version).where("keys_ok = 'true'"), star.kept_lines())


def user_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.user_identity_groups(_cleaned(spark, source_dir, "legacy_users"))


# Streaming jobs: each runs until the available input is processed and then
# reads back what it published. Checkpoints and outputs live in the shared
# checkpoint folder, per Spark application and source folder, so calling a
# job again resumes from its checkpoint instead of reprocessing.


def _stream_paths(spark: SparkSession, source_dir: str, job: str) -> order_streams.StreamPaths:
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    app_id = spark.sparkContext.applicationId
    return order_streams.StreamPaths(f"{shared_work_dir(spark)}/tillstar-streams/{app_id}/{digest}/{job}")


def _await(queries) -> None:
    for query in queries:
        query.awaitTermination()


def stream_load_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _stream_paths(spark, source_dir, "stream_load_orders")
    stream = order_streams.read_order_stream(spark, stream_path(source_dir, "orders_table"))
    _await([order_streams.start_order_load(stream, paths)])
    return spark.read.parquet(paths.sink("orders"))


def stream_months_by_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    paths = _stream_paths(spark, source_dir, "stream_months_by_sales")
    stream = order_streams.read_order_stream(spark, stream_path(source_dir, "orders_table"))
    _await(order_streams.start_monthly_sales(stream, star, paths))
    return order_streams.monthly_totals(spark, paths)


def stream_daily_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _stream_paths(spark, source_dir, "stream_daily_event_counts")
    stream = event_streams.read_event_stream(spark, stream_path(source_dir, "date_events"))
    _await(event_streams.start_daily_event_counts(stream, paths))
    return event_streams.daily_event_counts(spark, paths)


def stream_daily_sales_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    line_values = star["sales_lines"].select("date_uuid", F.lit(1).cast("long").alias("lines"), "line_pence")
    paths = _stream_paths(spark, source_dir, "stream_daily_sales_watermarked")
    stream = event_streams.read_event_stream(spark, stream_path(source_dir, "date_events"))
    _await(event_streams.start_daily_sales_watermarked(stream, paths, line_values))
    return event_streams.watermarked_daily_sales(spark, paths, line_values)


def stream_timed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match streamed order lines with streamed sale times; writes lines whose time is disputed and returns the others."""
    paths = _stream_paths(spark, source_dir, "stream_timed_orders")
    orders = order_streams.read_order_stream(spark, stream_path(source_dir, "orders_table"))
    events = event_streams.read_event_stream(spark, stream_path(source_dir, "date_events"))
    _await([timed_streams.start_timed_orders(orders, events, paths)])
    timed, disputed = timed_streams.timed_orders(spark, paths)
    replace_parquet_table(disputed, paths.sink("disputed_orders"))
    return timed
