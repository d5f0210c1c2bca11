"""One flat table of all sale lines, for tools that don't join."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.codes import pence_to_pounds, uuid_bytes, uuid_text
from tillstar.plans.star import FACT_COLUMNS
from tillstar.plans.warehouse import UUID_KEYS, broadcast_if_small


def flat_sales(star: Mapping[str, DataFrame]) -> DataFrame:
    """Every line of the fact with its time, customer, card, store and product, and what it is worth."""
    names = broadcast_if_small(star["dim_products"].select("product_code", "product_name"))
    lines = star["sales_lines"].join(names, "product_code", "left")
    return lines.select(
        *FACT_COLUMNS, "complete_timestamp", F.col("user_country").alias("customer_country_code"), "card_provider", "store_type", "locality",
        F.col("store_country").alias("store_country_code"), "product_name", "category", "product_price", pence_to_pounds(F.col("line_pence")).alias("line_value"),
    )


def clustered(lines: DataFrame, files: int | None = None) -> DataFrame:
    """Rows in ranges of store country and then time, one range for each file.

    Parquet keeps the smallest and largest value of each column, so a filter on one country or
    period opens only the files whose range it meets. A country with most of
    the sales is spread over many files by time.
    """
    order = ["store_country_code", "complete_timestamp"]
    uuids = [c for c in UUID_KEYS if c in lines.columns]
    moved = lines.withColumns({c: uuid_bytes(F.col(c)) for c in uuids})
    ranges = moved.repartitionByRange(files, *order) if files else moved.repartitionByRange(*order)
    return ranges.sortWithinPartitions(*order).withColumns({c: uuid_text(F.col(c)) for c in uuids})
