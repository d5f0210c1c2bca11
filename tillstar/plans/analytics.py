"""Further sales, customer and store analyses over a warehouse snapshot.

Same conventions as ``reports``: inputs are the snapshot's tables, line values
are summed exactly in pence. Rankings and sequences avoid windows keyed by a
value that may be hot (a category, a year): they rank within salted buckets
first, or order distinct values within small spans of time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import dates
from tillstar.functions.codes import pence_to_pounds
from tillstar.plans.reports import locality_group, share_of_total, total_sales

# Buckets used to spread one ranking group over many tasks before the final rank.
RANK_SALT_BUCKETS = 64


def _year(c: str = "complete_timestamp") -> Column:
    return F.year(c).alias("year")


def _month(c: str = "complete_timestamp") -> Column:
    return F.month(c).alias("month")


def _units() -> Column:
    return F.coalesce(F.sum("product_quantity"), F.lit(0)).cast("long").alias("units")


def sales_by_country_month(star: Mapping[str, DataFrame]) -> DataFrame:
    """Sale lines and sales per store country, year and month."""
    return (
        star["sales_lines"]
        .groupBy(F.col("store_country").alias("country_code"), _year(), _month())
        .agg(F.count("*").alias("lines"), total_sales())
    )


def store_sales_summary(star: Mapping[str, DataFrame]) -> DataFrame:
    """Per store: type, country, lines, units and sales; stores without sales
    show 0 lines and units. The fact is aggregated per store before it meets
    the store table."""
    per_store = star["sales_lines"].groupBy("store_code").agg(
        F.count("*").alias("lines"), _units(), F.sum("line_pence").alias("_pence")
    )
    stores = star["dim_store_details"].select("store_code", "store_type", "country_code")
    joined = stores.join(per_store, "store_code", "left")
    return joined.select(
        "store_code",
        "store_type",
        "country_code",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        pence_to_pounds(F.col("_pence")).alias("total_sales"),
    )


def top_products_by_category(star: Mapping[str, DataFrame], k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by sales value in each category.

    Ranks by sales descending, ties by product code; rank runs 1, 2, 3 without
    gaps. Products are first ranked inside salted buckets of their category so
    a category with very many products is not ranked in a single task; only
    each bucket's top ``k`` reach the final per-category ranking.
    """
    per_product = (
        star["sales_lines"]
        .groupBy("category", "product_code")
        .agg(F.sum("line_pence").alias("_pence"))
        .filter(F.col("_pence").isNotNull())
    )
    order = [F.col("_pence").desc(), F.col("product_code").asc()]
    salted = per_product.withColumn("_bucket", F.pmod(F.xxhash64("product_code"), F.lit(RANK_SALT_BUCKETS)))
    local = salted.withColumn(
        "_local", F.row_number().over(Window.partitionBy("category", "_bucket").orderBy(*order))
    ).filter(F.col("_local") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("category").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(
        "category", F.col("rank").cast("int").alias("rank"), "product_code",
        pence_to_pounds(F.col("_pence")).alias("total_sales"),
    )


def customer_spend(star: Mapping[str, DataFrame]) -> DataFrame:
    """Per customer: lines, units, spend and first and last purchase time."""
    return star["sales_lines"].groupBy("user_uuid").agg(
        F.count("*").alias("lines"),
        _units(),
        total_sales(),
        F.min("complete_timestamp").alias("first_sale"),
        F.max("complete_timestamp").alias("last_sale"),
    )


def sales_by_time_period(star: Mapping[str, DataFrame]) -> DataFrame:
    """Lines and sales per part of the day."""
    return star["sales_lines"].groupBy("time_period").agg(F.count("*").alias("lines"), total_sales())


def sales_by_card_provider(star: Mapping[str, DataFrame]) -> DataFrame:
    """Lines, distinct paying cards and sales per card provider."""
    return star["sales_lines"].groupBy("card_provider").agg(
        F.count("*").alias("lines"), F.countDistinct("card_number").alias("cards"), total_sales()
    )


def sales_by_customer_country(star: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct buying customers, lines and sales by the customer's country."""
    return star["sales_lines"].groupBy(F.col("user_country").alias("country_code")).agg(
        F.countDistinct("user_uuid").alias("customers"), F.count("*").alias("lines"), total_sales()
    )


def daily_sales(star: Mapping[str, DataFrame]) -> DataFrame:
    """Lines, units and sales per calendar day of the sale."""
    return star["sales_lines"].groupBy(F.to_date("complete_timestamp").alias("sale_date")).agg(
        F.count("*").alias("lines"), _units(), total_sales()
    )


def weight_category_sales(star: Mapping[str, DataFrame]) -> DataFrame:
    """Units, sales and shipped kilograms per product weight class."""
    shipped = F.col("product_quantity") * F.col("weight_in_kg")
    return star["sales_lines"].groupBy("weight_category").agg(
        _units(), total_sales(), F.sum(shipped).alias("total_kg")
    )


def removed_product_sales(star: Mapping[str, DataFrame]) -> DataFrame:
    """Lines and sales per year for removed versus still-available products."""
    return star["sales_lines"].groupBy(_year(), "is_removed").agg(F.count("*").alias("lines"), total_sales())


def category_sales_by_year(star: Mapping[str, DataFrame]) -> DataFrame:
    """Units, lines and sales per product category and year."""
    return star["sales_lines"].groupBy("category", _year()).agg(
        _units(), F.count("*").alias("lines"), total_sales()
    )


def first_purchase_cohorts(star: Mapping[str, DataFrame]) -> DataFrame:
    """Customers by join year and year of first purchase (null when none).

    Each customer's first purchase is aggregated from the fact before it is
    joined to the user table, so the join sees one row per customer.
    """
    first = star["sales_lines"].groupBy("user_uuid").agg(F.min("complete_timestamp").alias("_first"))
    users = star["dim_users"].select("user_uuid", F.year("join_date").alias("join_year"))
    cohorts = users.join(first, "user_uuid", "left").select(
        "join_year", F.year("_first").alias("first_purchase_year")
    )
    return cohorts.groupBy("join_year", "first_purchase_year").agg(F.count("*").alias("customers"))


def country_store_type_share(star: Mapping[str, DataFrame]) -> DataFrame:
    """Sales per store type in each country and its share of the country's
    sales."""
    per_type = star["sales_lines"].groupBy(F.col("store_country").alias("country_code"), "store_type").agg(
        F.sum("line_pence").alias("_pence")
    )
    return per_type.select(
        "country_code",
        "store_type",
        pence_to_pounds(F.col("_pence")).alias("total_sales"),
        share_of_total(F.col("_pence"), Window.partitionBy("country_code")).alias("share_of_country"),
    )


def sales_channel_by_year(star: Mapping[str, DataFrame]) -> DataFrame:
    """Online versus offline units, lines and sales per year."""
    return star["sales_lines"].groupBy(_year(), locality_group(F.col("locality")).alias("locality_group")).agg(
        _units(), F.count("*").alias("lines"), total_sales()
    )


def staff_per_store_type(star: Mapping[str, DataFrame]) -> DataFrame:
    """Stores and staff per country and store type."""
    return star["dim_store_details"].groupBy("country_code", "store_type").agg(
        F.count("store_code").alias("stores"), F.sum("staff_numbers").cast("long").alias("total_staff")
    )


def monthly_active_customers(star: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct buying customers and lines per year and month."""
    return star["sales_lines"].groupBy(_year(), _month()).agg(
        F.countDistinct("user_uuid").alias("customers"), F.count("*").alias("lines")
    )


def approx_monthly_customers(star: Mapping[str, DataFrame], relative_error: float = 0.01) -> DataFrame:
    """Like ``monthly_active_customers`` but the distinct count is a
    HyperLogLog++ estimate (fixed memory per group, mergeable map-side)."""
    return star["sales_lines"].groupBy(_year(), _month()).agg(
        F.approx_count_distinct("user_uuid", rsd=relative_error).cast("long").alias("approx_customers"),
        F.count("*").alias("lines"),
    )


def new_customers_by_join_month(star: Mapping[str, DataFrame]) -> DataFrame:
    """Users joining per year and month."""
    return star["dim_users"].groupBy(F.year("join_date").alias("year"), F.month("join_date").alias("month")).agg(
        F.count("*").alias("new_customers")
    )


def expired_card_sales(star: Mapping[str, DataFrame]) -> DataFrame:
    """Per card provider, lines paid after the card's expiry month and lines
    whose expiry is unknown."""
    expiry = F.col("datetime_expiry_date")
    expired = expiry.isNotNull() & (F.col("complete_timestamp") >= F.add_months(expiry.cast("date"), 1).cast("timestamp_ntz"))
    return star["sales_lines"].groupBy("card_provider").agg(
        F.count("*").alias("lines"),
        F.count_if(expired).alias("expired_lines"),
        F.count_if(expiry.isNull()).alias("unknown_expiry"),
    )


def basket_size_distribution(star: Mapping[str, DataFrame]) -> DataFrame:
    """How often each quantity per sale line occurs, as lines and a share of
    all lines (the share's denominator is a window over the few aggregated
    rows)."""
    per_quantity = star["orders_table"].groupBy("product_quantity").agg(F.count("*").alias("lines"))
    return per_quantity.select(
        "product_quantity", "lines", share_of_total(F.col("lines"), Window.partitionBy()).alias("share")
    )


def _monthly(star: Mapping[str, DataFrame]) -> DataFrame:
    return star["sales_lines"].groupBy(_year(), _month()).agg(F.sum("line_pence").alias("_pence"))


def year_over_year_month_sales(star: Mapping[str, DataFrame]) -> DataFrame:
    """Monthly sales beside the same month one year earlier, with the change
    in percent. Joins two aggregates of at most one row per month."""
    monthly = _monthly(star)
    prior = monthly.select(
        (F.col("year") + 1).alias("year"), "month", F.col("_pence").alias("_prior"), F.lit(True).alias("_had")
    )
    joined = monthly.join(prior, ["year", "month"], "left")
    total = pence_to_pounds(F.col("_pence"))
    before = pence_to_pounds(F.col("_prior"))
    change = F.when(F.col("_prior") != 0, (F.col("_pence") - F.col("_prior")).cast("double") / F.col("_prior") * 100.0)
    return joined.select(
        "year", "month", total.alias("total_sales"), before.alias("prior_year_sales"), change.alias("change_pct")
    )


def running_sales_by_year(star: Mapping[str, DataFrame]) -> DataFrame:
    """Monthly sales with the running total since the start of the year
    (null months count as 0). The window runs over monthly aggregates."""
    monthly = _monthly(star)
    to_date = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "year",
        "month",
        pence_to_pounds(F.col("_pence")).alias("total_sales"),
        pence_to_pounds(F.sum(F.coalesce("_pence", F.lit(0))).over(to_date)).alias("year_to_date"),
    )


def sale_gaps(star: Mapping[str, DataFrame]) -> DataFrame:
    """For every sale, the seconds until the next sale of the same year
    (ordered by time, ties by ``date_uuid``); null for a year's last sale.

    All sales of one moment but the last have a gap of 0, so only distinct
    moments need an order. They are ordered within their hour, which holds at
    most 3,600 of them, and an hour's last moment takes the first one of the
    year's next hour with sales.
    """
    moment = F.col("complete_timestamp")
    rows = star["dim_date_times"].select("date_uuid", "complete_timestamp", F.year(moment).cast("int").alias("year"))
    moments = rows.groupBy("complete_timestamp").agg(F.max("date_uuid").alias("_last")).withColumn("_hour", F.date_trunc("hour", moment))
    hours = moments.groupBy("_hour").agg(F.min("complete_timestamp").alias("_first"))
    by_year = Window.partitionBy(F.year("_hour")).orderBy("_hour")
    hours = hours.select("_hour", F.lead("_first").over(by_year).alias("_later"))
    in_hour = Window.partitionBy("_hour").orderBy("complete_timestamp")
    moments = moments.withColumn("_next", F.lead("complete_timestamp").over(in_hour)).join(hours, "_hour")
    after = moments.select("complete_timestamp", "_last", F.coalesce("_next", "_later").alias("_next"))
    seconds = dates.epoch_seconds(F.col("_next")) - dates.epoch_seconds(moment)
    gap = F.when(F.col("date_uuid") == F.col("_last"), seconds).when(F.col("date_uuid") < F.col("_last"), 0)
    return rows.join(after, "complete_timestamp", "left").select("date_uuid", "complete_timestamp", "year", gap.cast("long").alias("gap_seconds"))


def approx_median_gap(star: Mapping[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Per year, the count of gaps between consecutive sales and an
    approximate median gap (Greenwald-Khanna sketch, rank error about
    1/``accuracy``)."""
    gaps = sale_gaps(star)
    return gaps.groupBy("year").agg(
        F.count("gap_seconds").alias("gaps"),
        F.percentile_approx("gap_seconds", 0.5, accuracy).cast("long").alias("median_gap_seconds"),
    )


def store_sales_cadence(star: Mapping[str, DataFrame]) -> DataFrame:
    """Per store and year: distinct sales and the mean seconds between
    consecutive ones, as (latest - earliest) / (sales - 1)."""
    sales = (
        star["sales_lines"]
        .select("store_code", "date_uuid", "complete_timestamp")
        .dropDuplicates()
        .select("store_code", _year(), dates.epoch_seconds(F.col("complete_timestamp")).alias("_s"))
    )
    per = sales.groupBy("store_code", "year").agg(
        F.count("*").alias("sales"), F.min("_s").alias("_first"), F.max("_s").alias("_last")
    )
    mean = F.when(F.col("sales") > 1, (F.col("_last") - F.col("_first")) / (F.col("sales") - 1))
    return per.select("store_code", "year", "sales", mean.cast("double").alias("mean_gap_seconds"))


def approx_top_products(star: Mapping[str, DataFrame], phi: float = 0.001) -> DataFrame:
    """Products each selling at least ``phi`` of all units.

    One pass over the fact: units per product are a partial-then-final
    aggregate (exact, so within any error bound), checkpointed to the shared
    folder; the grand total is then summed from that per-product table (one
    row per product, not the fact) and applied as a literal. At most
    1/``phi`` products qualify.
    """
    per_product = (
        star["orders_table"]
        .groupBy("product_code")
        .agg(F.coalesce(F.sum("product_quantity"), F.lit(0)).cast("long").alias("est_units"))
        .checkpoint()
    )
    total = per_product.agg(F.coalesce(F.sum("est_units"), F.lit(0)).alias("total")).first()["total"]
    return per_product.filter(F.col("est_units") >= F.lit(phi * total))


def sales_by_weekday_hour(star: Mapping[str, DataFrame]) -> DataFrame:
    """Sale lines, units and sales by ISO weekday (1 Monday to 7 Sunday) and
    hour of the sale time: when in the week the shops are busy."""
    ts = F.col("complete_timestamp")
    return star["sales_lines"].groupBy(
        (F.weekday(ts) + 1).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour")
    ).agg(F.count("*").alias("lines"), _units(), total_sales())
