"""Profiling and audit jobs over the raw sources, the cleaning jobs and a
warehouse snapshot.

Profiles over many columns are one aggregation per table (every column's
counters in a single ``agg``) followed by an unpivot, so each table is scanned
once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions import codes, dates, measures, text
from tillstar.plans.loads import CLEANERS, latest_store_replies, parse_store_bodies
from tillstar.plans.star import CONFORM_RULES, FOREIGN_KEYS, RULES, STAR_TABLES, removed_flag
from tillstar.plans.warehouse import KEYS_OK, key_marker
from tillstar.sources.tables import SOURCE_TABLES

LOAD_NAMES = {
    "legacy_users": "load_legacy_users",
    "card_details": "load_card_details",
    "store_responses": "load_store_details",
    "product_catalog": "load_products",
    "orders_table": "load_orders",
    "date_events": "load_date_events",
}

# Sources whose text columns are profiled for missing-value spellings.
SENTINEL_TABLES = ["legacy_users", "card_details", "product_catalog", "orders_table", "date_events"]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _successful_bodies(responses: DataFrame) -> DataFrame:
    """Every successful store reply, parsed (not only each store's latest)."""
    ok = responses.filter(F.col("http_status") == 200).select("store_number", "body")
    return parse_store_bodies(ok)


def distinct_texts(columns: list[DataFrame]) -> DataFrame:
    """Distinct non-null values of several single-column DataFrames as ``raw``."""
    return _union([c.toDF("raw") for c in columns]).filter(F.col("raw").isNotNull()).distinct()


def parse_dates(sources: dict[str, DataFrame]) -> DataFrame:
    """Every distinct date text of the sources with the date it denotes."""
    texts = distinct_texts(
        [
            sources["legacy_users"].select("date_of_birth"),
            sources["legacy_users"].select("join_date"),
            sources["card_details"].select("date_payment_confirmed"),
            sources["product_catalog"].select("date_added"),
            _successful_bodies(sources["store_responses"]).select("opening_date"),
        ]
    )
    return texts.select("raw", dates.parse_free_date(F.col("raw")).alias("parsed"))


def product_weights(sources: dict[str, DataFrame]) -> DataFrame:
    """Every distinct weight text with its kilograms and shipping class."""
    weights = sources["product_catalog"].select("weight").filter(F.col("weight").isNotNull()).distinct()
    kg = measures.weight_to_kg(F.col("weight"))
    return weights.select("weight", kg.alias("weight_in_kg"), measures.weight_category(kg).alias("weight_category"))


def normalize_user_names(sources: dict[str, DataFrame]) -> DataFrame:
    """Every distinct first or last name with its normal form and, when that
    is a valid name, the conformed value."""
    users = sources["legacy_users"]
    names = distinct_texts([users.select("first_name"), users.select("last_name")]).filter(F.col("raw") != "NULL")
    normalized = text.normalize_name(F.col("raw"))
    return names.select("raw", normalized.alias("normalized"), text.valid_name(normalized).alias("conformed"))


def card_expiry_dates(sources: dict[str, DataFrame]) -> DataFrame:
    """Every distinct ``MM/YY`` expiry with the first moment of its month."""
    expiries = (
        sources["card_details"].select("expiry_date").filter(dates.is_expiry_text(F.col("expiry_date"))).distinct()
    )
    return expiries.select("expiry_date", dates.expiry_to_timestamp(F.col("expiry_date")).alias("datetime_expiry_date"))


def clean_card_numbers(sources: dict[str, DataFrame]) -> DataFrame:
    """Every distinct card number with its cleaned form (``?`` removed, all
    digits) or null."""
    numbers = sources["card_details"].select("card_number").filter(F.col("card_number").isNotNull()).distinct()
    return numbers.select("card_number", codes.clean_card_number(F.col("card_number")).alias("cleaned"))


def staff_digits(sources: dict[str, DataFrame]) -> DataFrame:
    """Per store with a successful reply, the staff count text of its latest
    reply and the count read from its digits."""
    stores = parse_store_bodies(latest_store_replies(sources["store_responses"]))
    return stores.select(
        "store_number",
        F.col("staff_numbers").alias("raw"),
        codes.digits_to_int(F.col("staff_numbers")).alias("staff_numbers"),
    )


def product_prices(sources: dict[str, DataFrame]) -> DataFrame:
    """Every distinct price text with its value in pounds, or null."""
    prices = sources["product_catalog"].select("product_price").filter(F.col("product_price").isNotNull()).distinct()
    return prices.select("product_price", codes.price_value(F.col("product_price")).alias("price"))


def canonical_uuids(sources: dict[str, DataFrame]) -> DataFrame:
    """Every distinct UUID text of the sources with its canonical form."""
    texts = distinct_texts(
        [
            sources["legacy_users"].select("user_uuid"),
            sources["orders_table"].select("date_uuid"),
            sources["orders_table"].select("user_uuid"),
            sources["product_catalog"].select("uuid"),
            sources["date_events"].select("date_uuid"),
        ]
    )
    return texts.select("raw", codes.canonical_uuid(F.col("raw")).alias("canonical"))


def removed_flags(sources: dict[str, DataFrame]) -> DataFrame:
    """Each cleaned product's removed flag and weight class."""
    products = CLEANERS["product_catalog"](sources["product_catalog"]).kept
    return products.select(
        "index",
        "product_code",
        removed_flag(F.col("removed")).alias("is_removed"),
        measures.weight_category(F.col("weight_in_kg")).alias("weight_category"),
    )


def code_shapes(sources: dict[str, DataFrame]) -> DataFrame:
    """Every distinct store code, product code, card number and EAN with
    whether its shape is valid."""
    orders = sources["orders_table"]
    catalog = sources["product_catalog"]
    bodies = _successful_bodies(sources["store_responses"])
    checks = [
        ("store_code", [orders.select("store_code"), bodies.select("store_code")], codes.valid_store_code),
        ("product_code", [orders.select("product_code"), catalog.select("product_code")], codes.valid_product_code),
        ("card_number", [orders.select("card_number")], codes.valid_digits),
        ("EAN", [catalog.select("EAN")], codes.valid_digits),
    ]
    parts = []
    for name, columns, validator in checks:
        values = distinct_texts(columns)
        parts.append(
            values.select(
                F.lit(name).alias("column_name"),
                F.col("raw").alias("value"),
                validator(F.col("raw")).isNotNull().alias("valid"),
            )
        )
    return _union(parts)


def _unpivot_profile(table: str, profile: DataFrame, columns: list[str], measures_: list[str]) -> DataFrame:
    """One row per column from a one-row profile with ``<column>__<measure>``
    fields."""
    entries = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{m}").alias(m) for m in measures_]) for c in columns
    ]
    return profile.select(F.explode(F.array(*entries)).alias("p")).select(
        F.lit(table).alias("table_name"), "p.*"
    )


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def null_sentinel_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Per text column: rows, real nulls and the texts ``NULL``, empty and
    ``N/A``, counted exactly."""
    parts = []
    for table in SENTINEL_TABLES:
        df = sources[table]
        cols = _string_columns(df)
        aggs = [F.count("*").alias("__rows")]
        for c in cols:
            col = F.col(c)
            aggs += [
                F.count_if(col.isNull()).alias(f"{c}__nulls"),
                F.count_if(col == "NULL").alias(f"{c}__null_text"),
                F.count_if(F.length(col) == 0).alias(f"{c}__empty"),
                F.count_if(col == "N/A").alias(f"{c}__na"),
            ]
        profile = df.agg(*aggs)
        profile = profile.select("*", *[F.col("__rows").alias(f"{c}__rows") for c in cols])
        parts.append(_unpivot_profile(table, profile, cols, ["rows", "nulls", "null_text", "empty", "na"]))
    return _union(parts)


def source_inventory(sources: dict[str, DataFrame]) -> DataFrame:
    """Each source table with its row and column counts."""
    parts = [
        sources[t].agg(F.count("*").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count", F.lit(len(sources[t].columns)).alias("column_count")
        )
        for t in SOURCE_TABLES
    ]
    return _union(parts)


def exact_duplicate_rows(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source table: rows, distinct rows (nulls equal) and repeats.

    Distinct rows come from a grouping on every column, which combines
    map-side, so a row repeated very many times is counted cheaply.
    """
    parts = []
    for t in SOURCE_TABLES:
        df = sources[t]
        per_row = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
        parts.append(
            per_row.agg(
                F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
                F.count("*").alias("distinct_rows"),
            ).select(F.lit(t).alias("table_name"), "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated"))
        )
    return _union(parts)


def near_duplicate_users(sources: dict[str, DataFrame]) -> DataFrame:
    """Canonical user ids held by two or more cleaned user rows."""
    users = CLEANERS["legacy_users"](sources["legacy_users"]).kept
    keyed = users.select(codes.canonical_uuid(F.col("user_uuid")).alias("user_uuid"), "index", "first_name", "last_name")
    grouped = keyed.filter(F.col("user_uuid").isNotNull()).groupBy("user_uuid").agg(
        F.count("*").alias("rows"),
        F.min("index").alias("min_index"),
        F.max("index").alias("max_index"),
        (
            (F.min("first_name") != F.max("first_name"))
            | (F.min("last_name") != F.max("last_name"))
            | (F.count("first_name") != F.count("*"))
            | (F.count("last_name") != F.count("*"))
        ).alias("names_differ"),
    )
    return grouped.filter(F.col("rows") >= 2)


def row_accounting(star: Mapping[str, DataFrame]) -> DataFrame:
    """Per load: rows read, kept, rejected and removed as exact repeats, as
    counted when the snapshot was built from the loads' written outputs."""
    return star["load_report"]


def load_rejects_summary(star: Mapping[str, DataFrame]) -> DataFrame:
    """Per load and cleaning step, how many rows that step rejected, from the
    rejected rows the loads wrote with the snapshot."""
    return star["load_rejects"].groupBy("load_name", "step").agg(F.count("*").alias("rows"))


def preview_rows(sources: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """Any ``n`` rows of the orders table, for a quick look."""
    return sources["orders_table"].limit(n)


def primary_key_violations(star: Mapping[str, DataFrame]) -> DataFrame:
    """Dimension key values held by two or more conformed rows, with the rows
    (exact repeats included) and the distinct rows holding each. The counts
    are kept per key when the snapshot is built."""
    return star["key_counts"]


def orphan_orders(orders: DataFrame, checked: DataFrame) -> DataFrame:
    """Order rows whose conformed key is missing from its published
    dimension, one row per (index, key column) with the key as delivered.

    ``checked`` holds a snapshot's order lines with the outcome of each key
    check. Only its quarantined part is read, and only those orders are looked up
    in the source for the text that was delivered.
    """
    bad = checked.filter(F.col(KEYS_OK).cast("string") == "false")
    columns = [F.when(F.col(c).isNotNull() & F.col(key_marker(c)).isNull(), F.lit(c)) for c, _dim in FOREIGN_KEYS]
    orphans = bad.select("index", F.explode(F.array_compact(F.array(*columns))).alias("column_name")).distinct()
    value = F.coalesce(*[F.when(F.col("column_name") == c, F.col(c)) for c, _dim in FOREIGN_KEYS])
    return orders.join(orphans, "index").select("index", "column_name", value.alias("value")).dropDuplicates(["index", "column_name"])


RULE_NAMES = {rule for rules in CONFORM_RULES.values() for _c, rule in rules}


def rule_rejects(star: Mapping[str, DataFrame]) -> DataFrame:
    """Cells nulled by a conform rule, per (table, column, rule, value), from
    the snapshot's rejects table."""
    return (
        star["rejects"]
        .filter(F.col("rule").isin(*sorted(RULE_NAMES)))
        .groupBy("table_name", "column_name", "rule", "value")
        .agg(F.sum("rows").cast("long").alias("cells"))
    )


def key_audit(star: Mapping[str, DataFrame]) -> DataFrame:
    """Every primary and foreign key with its null, duplicate and orphan
    counts, as recorded when the snapshot was built."""
    return star["key_report"]


def max_length_profile(star: Mapping[str, DataFrame]) -> DataFrame:
    """Longest text (in characters) of each string column of the six star
    tables; 255 for a column without values."""
    parts = []
    for table in STAR_TABLES:
        df = star[table]
        cols = _string_columns(df)
        if not cols:
            continue
        profile = df.agg(
            *[F.coalesce(F.max(F.length(F.col(c))), F.lit(255)).cast("int").alias(f"{c}__max_length") for c in cols]
        )
        parts.append(_unpivot_profile(table, profile, cols, ["max_length"]))
    return _union(parts)


# The type each conformed column should have in the published star.
EXPECTED_TYPES = {
    "uuid": "string",
    "digits": "string",
    "store_code": "string",
    "product_code": "string",
    "price": "double",
    "smallint": "smallint",
}


def column_type_audit(star: Mapping[str, DataFrame]) -> DataFrame:
    """Per conformed column: the expected type, the type actually stored in
    the snapshot and how many non-null values its rule nulled."""
    spark = star["rejects"].sparkSession
    rows = []
    for table, rules in CONFORM_RULES.items():
        stored = dict(star[table].dtypes)
        for col, rule in rules:
            rows.append((table, col, rule, EXPECTED_TYPES[rule], stored.get(col)))
    schema = "table_name string, column_name string, rule string, expected_type string, stored_type string"
    columns = spark.createDataFrame(rows, schema)
    lost = (
        star["rejects"]
        .groupBy("table_name", "column_name", "rule")
        .agg(F.sum("rows").cast("long").alias("lost_values"))
    )
    return columns.join(lost, ["table_name", "column_name", "rule"], "left").select(
        "table_name",
        "column_name",
        "expected_type",
        "stored_type",
        (F.col("expected_type") == F.col("stored_type")).alias("type_matches"),
        F.coalesce("lost_values", F.lit(0)).cast("long").alias("lost_values"),
    )
