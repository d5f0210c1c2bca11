"""The ten business reports, over a published warehouse snapshot.

Every report takes the snapshot's tables (``dict`` of name to DataFrame) and
returns a lazy DataFrame. Sales reports read ``sales_lines``: the keyed fact
already joined to its dimensions when the snapshot was built, so a report is
one partial-then-final aggregation with no join at report time. A line's
value is quantity times price, summed in whole pence (exact, independent of
partitioning) and returned as pounds in a double.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import dates
from tillstar.functions.codes import pence_to_pounds

ONLINE_LOCALITY = "online"


def total_sales(alias: str = "total_sales") -> Column:
    """Exact sum of line values in pence, as pounds; null when all are null."""
    return pence_to_pounds(F.sum("line_pence")).alias(alias)


def locality_group(locality: Column) -> Column:
    """``web`` for the online store, ``Offline`` for every other (or unknown)
    locality."""
    return F.when(locality == ONLINE_LOCALITY, F.lit("web")).otherwise(F.lit("Offline"))


def share_of_total(part: Column, window: Window) -> Column:
    """``part`` as a percentage of its sum over ``window``; null when that sum
    is zero or null."""
    whole = F.sum(part).over(window)
    return F.when(whole != 0, part.cast("double") / whole.cast("double") * 100.0)


def stores_per_country(star: Mapping[str, DataFrame]) -> DataFrame:
    """Number of stores per country code, the web store included."""
    return star["dim_store_details"].groupBy("country_code").agg(F.count("store_code").alias("total_stores"))


def stores_per_locality(star: Mapping[str, DataFrame]) -> DataFrame:
    """Localities ranked by number of stores, ties by locality."""
    return (
        star["dim_store_details"]
        .groupBy("locality")
        .agg(F.count("store_code").alias("total_stores"))
        .orderBy(F.col("total_stores").desc(), F.col("locality").asc())
    )


def _monthly_pence(star: Mapping[str, DataFrame]) -> DataFrame:
    return star["sales_lines"].groupBy(F.col("date_month").alias("month")).agg(F.sum("line_pence").alias("_pence"))


def months_by_sales(star: Mapping[str, DataFrame]) -> DataFrame:
    """Calendar months (text, pooled over all years) by total sales, largest
    first with nulls first, ties by month."""
    return (
        _monthly_pence(star)
        .select("month", pence_to_pounds(F.col("_pence")).alias("total_sales"))
        .orderBy(F.col("total_sales").desc_nulls_first(), F.col("month").asc())
    )


def sales_per_month(star: Mapping[str, DataFrame]) -> DataFrame:
    """Total sales per month text, ordered by the month as text (1, 10, 11,
    12, 2, ...), nulls last."""
    return (
        _monthly_pence(star)
        .select("month", pence_to_pounds(F.col("_pence")).alias("total_sales"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def online_vs_offline(star: Mapping[str, DataFrame]) -> DataFrame:
    """Units and sale lines for the web store versus all physical stores."""
    return (
        star["sales_lines"]
        .groupBy(locality_group(F.col("locality")).alias("locality_group"))
        .agg(
            F.sum("product_quantity").cast("long").alias("product_quantity_count"),
            F.count("date_uuid").alias("number_of_sales"),
        )
    )


def store_type_share(star: Mapping[str, DataFrame]) -> DataFrame:
    """Sales per store type and its percentage of all sales.

    The share's denominator is a window over the already aggregated rows (one
    per store type), not a second pass over the fact.
    """
    per_type = star["sales_lines"].groupBy("store_type").agg(F.sum("line_pence").alias("_pence"))
    return per_type.select(
        "store_type",
        pence_to_pounds(F.col("_pence")).alias("total_sales"),
        share_of_total(F.col("_pence"), Window.partitionBy()).alias("percentage_total"),
    )


def sales_by_year_month(star: Mapping[str, DataFrame]) -> DataFrame:
    """Sales for every (year, month) text pair, largest first with nulls
    first, ties by year then month."""
    return (
        star["sales_lines"]
        .groupBy(F.col("date_year").alias("year"), F.col("date_month").alias("month"))
        .agg(total_sales())
        .orderBy(F.col("total_sales").desc_nulls_first(), F.col("year").asc(), F.col("month").asc())
    )


def staff_per_country(star: Mapping[str, DataFrame]) -> DataFrame:
    """Total staff per country code."""
    return (
        star["dim_store_details"]
        .groupBy("country_code")
        .agg(F.sum("staff_numbers").cast("long").alias("total_staff"))
    )


def store_type_sales_in_country(star: Mapping[str, DataFrame], country: str = "DE") -> DataFrame:
    """Sales per store type among stores whose country code is exactly
    ``country``."""
    return (
        star["sales_lines"]
        .filter(F.col("store_country") == country)
        .groupBy(F.col("store_country").alias("country_code"), "store_type")
        .agg(total_sales())
    )


def sales_speed(star: Mapping[str, DataFrame]) -> DataFrame:
    """Per year, the mean time between consecutive sales, slowest first.

    Consecutive gaps telescope, so their mean is (latest - earliest) /
    (count - 1): an ordinary aggregate instead of a per-year sorted window,
    which would put each year's rows in one task.
    """
    stamps = star["dim_date_times"].select(
        F.year("complete_timestamp").alias("year"),
        dates.epoch_seconds(F.col("complete_timestamp")).alias("_s"),
    )
    per_year = stamps.groupBy("year").agg(
        F.count("_s").alias("_n"), F.min("_s").alias("_first"), F.max("_s").alias("_last")
    )
    mean = F.when(F.col("_n") > 1, (F.col("_last") - F.col("_first")) / (F.col("_n") - 1))
    return (
        per_year.select("year", mean.alias("_mean"))
        .orderBy(F.col("_mean").desc_nulls_first(), F.col("year").asc())
        .select("year", dates.format_duration(F.col("_mean")).alias("actual_time_taken"))
    )


BUSINESS_REPORTS = {
    "stores_per_country": stores_per_country,
    "stores_per_locality": stores_per_locality,
    "months_by_sales": months_by_sales,
    "sales_per_month": sales_per_month,
    "online_vs_offline": online_vs_offline,
    "store_type_share": store_type_share,
    "sales_by_year_month": sales_by_year_month,
    "staff_per_country": staff_per_country,
    "store_type_sales_in_country": store_type_sales_in_country,
    "sales_speed": sales_speed,
}
