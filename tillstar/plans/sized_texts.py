"""Texts of the star made fit for a database with sized columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.casts import valid_expiry, valid_number
from tillstar.functions.text import valid_name

RULES = {"number": valid_number, "text": valid_name, "expiry": valid_expiry}

#: Width of free texts, and of columns without any text.
FREE_WIDTH = 255

# Each column's rule, and whether it has the free width or one fitted to its texts.
TEXT_COLUMNS = {
    "dim_users": {"first_name": ("text", True), "last_name": ("text", True), "country_code": ("text", False)},
    "dim_card_details": {"expiry_date": ("expiry", False)},
    "dim_store_details": {"locality": ("text", True), "store_type": ("text", True), "continent": ("text", True), "country_code": ("text", False)},
    "dim_date_times": {"day": ("number", False), "month": ("number", False), "year": ("number", False), "time_period": ("text", False)},
}


def fit_texts(df: DataFrame, table: str) -> DataFrame:
    """Null the cells that break their column's rule and cut free texts to their width. Doing it again changes nothing."""
    columns = TEXT_COLUMNS[table].items()
    return df.withColumns({c: F.substring(RULES[rule](F.col(c)), 1, FREE_WIDTH) if free else RULES[rule](F.col(c)) for c, (rule, free) in columns})


def failing_texts(df: DataFrame, table: str) -> DataFrame:
    """The values that ``fit_texts`` nulls, with their column, rule and number of cells."""
    cells = [
        F.when(F.col(c).isNotNull() & RULES[rule](F.col(c)).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(c).alias("value")))
        for c, (rule, _) in TEXT_COLUMNS[table].items()
    ]
    found = df.select(F.explode(F.array_compact(F.array(*cells))).alias("cell")).groupBy("cell").agg(F.count("*").alias("cells"))
    return found.select(F.lit(table).alias("table_name"), "cell.*", "cells")


def text_widths(star: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: failing and cut cells, and the width that a database column needs. One pass over each table."""
    parts = []
    for table, columns in TEXT_COLUMNS.items():
        counts = []
        for c, (rule, free) in columns.items():
            valid = RULES[rule](F.col(c))
            width = F.lit(FREE_WIDTH) if free else F.coalesce(F.max(F.length(valid)), F.lit(FREE_WIDTH))
            counts.append(
                F.struct(
                    F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.count_if(F.col(c).isNotNull() & valid.isNull()).alias("failed_cells"),
                    (F.count_if(F.length(valid) > FREE_WIDTH) if free else F.lit(0).cast("long")).alias("cut_cells"), width.cast("int").alias("width"),
                )
            )
        parts.append(star[table].agg(F.array(*counts).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.unionByName, parts)
