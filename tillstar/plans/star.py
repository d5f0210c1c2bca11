"""Conforming the staging tables into a keyed star schema.

A single rule table says which cells of which star table are validated and
retyped. Conforming one table is one projection (all its rules at once); the
cells a rule nulls are gathered in the same pass. Keying a dimension first
finds the keys on more than one row from their hashes alone, so that rows with
a key of their own are never shuffled. The others take two aggregations: exact
repeats collapse, then each key counts its distinct rows and keys held by two
or more rows are rejected wholly. All aggregations combine map-side, so a hot
key or a heavily repeated row never lands whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import codes, measures

# star table -> (staging table, primary key); the fact has no primary key.
DIMENSIONS = {
    "dim_users": ("users", "user_uuid"),
    "dim_card_details": ("cards", "card_number"),
    "dim_store_details": ("stores", "store_code"),
    "dim_products": ("products", "product_code"),
    "dim_date_times": ("dates", "date_uuid"),
}
FACT = "orders_table"
STAR_TABLES = [FACT, *DIMENSIONS]

# Foreign keys of the fact, in the order they are checked.
FOREIGN_KEYS = [
    ("date_uuid", "dim_date_times"),
    ("user_uuid", "dim_users"),
    ("card_number", "dim_card_details"),
    ("store_code", "dim_store_details"),
    ("product_code", "dim_products"),
]

FACT_COLUMNS = ["date_uuid", "user_uuid", "card_number", "store_code", "product_code", "product_quantity"]


def _rule_uuid(c: Column) -> Column:
    return codes.canonical_uuid(c)


def _rule_digits(c: Column) -> Column:
    return codes.valid_digits(c)


def _rule_store_code(c: Column) -> Column:
    return codes.valid_store_code(c)


def _rule_product_code(c: Column) -> Column:
    return codes.valid_product_code(c)


def _rule_price(c: Column) -> Column:
    return codes.price_value(c)


def _rule_smallint(c: Column) -> Column:
    return codes.to_smallint(c)


RULES = {
    "uuid": _rule_uuid,
    "digits": _rule_digits,
    "store_code": _rule_store_code,
    "product_code": _rule_product_code,
    "price": _rule_price,
    "smallint": _rule_smallint,
}

# The cells each star table validates, as (column, rule).
CONFORM_RULES: dict[str, list[tuple[str, str]]] = {
    "orders_table": [
        ("date_uuid", "uuid"),
        ("user_uuid", "uuid"),
        ("card_number", "digits"),
        ("store_code", "store_code"),
        ("product_code", "product_code"),
        ("product_quantity", "smallint"),
    ],
    "dim_users": [("user_uuid", "uuid")],
    "dim_card_details": [("card_number", "digits")],
    "dim_store_details": [("store_code", "store_code"), ("staff_numbers", "smallint")],
    "dim_products": [
        ("product_price", "price"),
        ("EAN", "digits"),
        ("uuid", "uuid"),
        ("product_code", "product_code"),
    ],
    "dim_date_times": [("date_uuid", "uuid")],
}

def conform(df: DataFrame, table: str) -> DataFrame:
    """Apply the table's rules in one projection; other columns pass through.

    Products also gain ``weight_category`` and the ``is_removed`` flag.
    """
    rules = CONFORM_RULES[table]
    out = df.withColumns({col: RULES[rule](F.col(col)) for col, rule in rules})
    if table == "dim_products":
        out = out.withColumns(
            {
                "weight_category": measures.weight_category(F.col("weight_in_kg")),
                "is_removed": removed_flag(F.col("removed")),
            }
        )
    return out


def removed_flag(removed: Column) -> Column:
    """``Removed`` is true, ``Still_available`` false, anything else null."""
    return F.when(removed == "Removed", F.lit(True)).when(removed == "Still_available", F.lit(False))


REJECTED_CELLS = "_rejected_cells"


def rejected_cells(table: str) -> Column:
    """Array of the cells the table's rules null in a row, each as (column,
    rule, value before the rule); empty for a clean row. Computed from the
    input row, so it can sit in the same projection as ``conform``."""
    entries = []
    for col, rule in CONFORM_RULES[table]:
        before = F.col(col)
        after = RULES[rule](before)
        entries.append(
            F.when(
                before.isNotNull() & after.isNull(),
                F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), before.cast("string").alias("value")),
            )
        )
    return F.array_compact(F.array(*entries))


def conform_recording(df: DataFrame, table: str) -> DataFrame:
    """``conform`` plus a ``_rejected_cells`` column, in one pass."""
    return conform(df.withColumn(REJECTED_CELLS, rejected_cells(table)), table)


def cell_rejects(df: DataFrame, table: str) -> DataFrame:
    """Cells the table's rules null: one row per (column, rule, value) with
    how many cells, repeated rows included. ``df`` is either unconformed or
    carries ``_rejected_cells``. Only rejected cells are emitted and the
    count is a partial aggregate."""
    cells = F.col(REJECTED_CELLS) if REJECTED_CELLS in df.columns else rejected_cells(table)
    exploded = df.select(F.explode(cells).alias("r"))
    return (
        exploded.groupBy("r.column_name", "r.rule", "r.value")
        .agg(F.count("*").alias("cells"))
        .select(F.lit(table).alias("table_name"), "column_name", "rule", "value", "cells")
    )


KEY_HASH = "_key_hash"


@dataclass(frozen=True)
class KeyedDimension:
    """A dimension split by its primary key.

    ``by_key`` has one row per non-null key that may repeat (see
    ``repeated_hashes``) with ``_rows`` (distinct rows holding it), ``_copies``
    (rows holding it, exact repeats included) and that row's values when
    ``_rows`` is 1. All other keys are on one row each.
    """

    staged: DataFrame
    key: str
    repeated: DataFrame
    by_key: DataFrame

    @property
    def kept(self) -> DataFrame:
        single = _hashed(self.staged, self.key).join(self.repeated, KEY_HASH, "left_anti")
        collapsed = self.by_key.filter(F.col("_rows") == 1)
        return single.select(*self.staged.columns).unionByName(collapsed.select(*self.staged.columns))

    @property
    def conflicting_keys(self) -> DataFrame:
        return self.by_key.filter(F.col("_rows") > 1).select(self.key, "_rows")

    def null_key_rows(self) -> DataFrame:
        return self.staged.filter(F.col(self.key).isNull())

    def conflicting_rows(self, conflicting_keys: DataFrame) -> DataFrame:
        """Distinct rows of keys held by two or more rows, found among the rows whose key may repeat."""
        candidates = _hashed(self.staged, self.key).join(self.repeated, KEY_HASH, "left_semi").select(*self.staged.columns)
        return candidates.join(conflicting_keys.select(self.key), self.key, "left_semi").dropDuplicates()


def _hashed(staged: DataFrame, key: str) -> DataFrame:
    return staged.filter(F.col(key).isNotNull()).withColumn(KEY_HASH, F.xxhash64(key))


def repeated_hashes(staged: DataFrame, key: str) -> DataFrame:
    """Hashes of the non-null keys on more than one row. Two keys with one
    hash are in here too, which only means that their rows are compared."""
    return _hashed(staged, key).groupBy(KEY_HASH).agg(F.count("*").alias("n")).filter(F.col("n") > 1).select(KEY_HASH)


def key_dimension(staged: DataFrame, key: str, repeated: DataFrame) -> KeyedDimension:
    """Group the rows of a conformed dimension whose key may repeat: null keys
    are set aside, exact repeats count once, and a key on two different rows is
    marked conflicting. ``repeated`` holds the ``repeated_hashes``."""
    others = [c for c in staged.columns if c != key]
    candidates = _hashed(staged, key).join(repeated, KEY_HASH, "left_semi")
    distinct = candidates.groupBy(*staged.columns).agg(F.count("*").alias("_copies"))
    by_key = distinct.groupBy(key).agg(
        F.count("*").alias("_rows"),
        F.sum("_copies").cast("long").alias("_copies"),
        *[F.first(c).alias(c) for c in others],
    )
    return KeyedDimension(staged=staged, key=key, repeated=repeated, by_key=by_key)


def rows_as_json(df: DataFrame) -> Column:
    return F.to_json(F.struct(*df.columns))
