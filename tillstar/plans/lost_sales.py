"""Order lines that the star loses: what each was lost to, and how to keep them.

Only the quarantined lines of a snapshot and the source rows that hold their
keys are looked at, so the work grows with what was lost, not with all sales.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import codes, dates, text
from tillstar.operators.rows import replace_sentinels
from tillstar.plans import loads
from tillstar.plans.star import FACT_COLUMNS, FOREIGN_KEYS, REJECTED_CELLS, conform
from tillstar.plans.warehouse import KEYS_OK, key_marker


def lost_lines(checked: DataFrame) -> DataFrame:
    """The lines of a snapshot's checked fact that break a key."""
    return checked.where(F.col(KEYS_OK).cast("string") == "false")


def _lost_keys(lost: DataFrame, column: str) -> DataFrame:
    """Distinct keys of one column that the lines have and their dimension lacks."""
    return lost.where(F.col(column).isNotNull() & F.col(key_marker(column)).isNull()).select(column).distinct()


def source_keys(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every key that any source row of a dimension has, conformed, by the fact's column; rows repeat and may be null."""
    replies = loads.parse_store_bodies(sources["store_responses"].where("http_status = 200"))
    return {
        "date_uuid": sources["date_events"].select(codes.canonical_uuid(F.col("date_uuid")).alias("date_uuid")),
        "user_uuid": sources["legacy_users"].select(codes.canonical_uuid(F.col("user_uuid")).alias("user_uuid")),
        "card_number": sources["card_details"].select(codes.clean_card_number(F.col("card_number")).alias("card_number")),
        "store_code": replies.select(codes.valid_store_code(F.col("store_code")).alias("store_code")),
        "product_code": sources["product_catalog"].select(codes.valid_product_code(F.col("product_code")).alias("product_code")),
    }


def lost_lines_with_causes(checked: DataFrame, key_counts: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Each lost line with ``broken``: its unsound keys' columns and causes.

    A key is ``missing`` if it was delivered as null, ``malformed`` if
    conforming made it null, ``unknown`` if no source row has it, ``conflicting``
    if different rows of its dimension do, and ``dropped`` if the load kept none of its rows.
    """
    lost, known = lost_lines(checked), source_keys(sources)
    lines, broken = lost, []
    for column, dim in FOREIGN_KEYS:
        keys = _lost_keys(lost, column)
        found = known[column].join(keys, column, "left_semi").distinct().withColumn("_found", F.lit(True))
        conflicting = key_counts.where((F.col("table_name") == dim) & (F.col("distinct_rows") > 1))
        conflicting = conflicting.select(F.col("key_value").alias(column), F.lit(True).alias("_conflicting"))
        cause = F.when(F.col("_conflicting"), "conflicting").when(F.col("_found"), "dropped").otherwise("unknown")
        causes = keys.join(found, column, "left").join(conflicting, column, "left").select(column, cause.alias(f"_cause_{column}"))
        lines = lines.join(causes, column, "left")
        nulled = F.array_contains(F.col(f"{REJECTED_CELLS}.column_name"), column)
        cause = F.when(F.col(column).isNotNull(), F.col(f"_cause_{column}")).when(nulled, "malformed").otherwise("missing")
        broken.append(F.when(cause.isNotNull(), F.struct(F.lit(column).alias("column_name"), cause.alias("cause"))))
    return lines.select("index", *FACT_COLUMNS, F.array_compact(F.array(*broken)).alias("broken"))


def lost_sales_causes(lines: DataFrame) -> DataFrame:
    """How many lines each cause befell, and how many lines and units mending it alone would bring back."""
    sole = F.size("broken") == 1
    causes = lines.select(F.explode("broken").alias("key"), sole.alias("sole"), F.when(sole, F.col("product_quantity").cast("long")).alias("units"))
    return causes.groupBy("key.column_name", "key.cause").agg(
        F.count("*").alias("lines"), F.count_if("sole").alias("sole_lines"), F.coalesce(F.sum("units"), F.lit(0)).alias("sole_units")
    )


def _keep_cells(rows: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    return rows.withColumns({column: F.when(holds, F.col(column)) for column, holds in conditions.items()})


def mended_rows(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every source row in the form of its dimension, with null for each cell that would have had it rejected."""
    clean = {name: replace_sentinels(rows) for name, rows in sources.items()}
    users = clean["legacy_users"].withColumns(
        {
            "first_name": text.normalize_name(F.col("first_name")),
            "last_name": text.normalize_name(F.col("last_name")),
            "date_of_birth": dates.parse_free_date(F.col("date_of_birth")),
            "join_date": dates.parse_free_date(F.col("join_date")),
            "country_code": F.replace("country_code", F.lit("GGB"), F.lit("GB")),
        }
    )
    replies = loads.latest_store_replies(sources["store_responses"])
    fields = F.map_filter(F.from_json("body", "map<string,string>"), lambda _, value: value != "NULL")
    stores = loads.check_store_replies(replies.withColumn("body", F.to_json(fields))).checked
    web = F.col("store_number") == loads.WEB_STORE_NUMBER
    products = loads.clean_products(clean["product_catalog"]).checked
    times = loads.clean_date_events(clean["date_events"]).checked
    full_year = F.col("year").rlike(text.YEAR_PATTERN)
    kept = {
        "dim_users": _keep_cells(
            users, {"country_code": F.col("country_code").rlike(text.COUNTRY_CODE_PATTERN), "country": F.col("country").rlike(text.PLACE_PATTERN)}
        ),
        "dim_card_details": _keep_cells(
            loads.clean_cards(clean["card_details"]).checked,
            {"expiry_date": dates.is_expiry_text(F.col("expiry_date")), "card_provider": F.col("card_provider").isin(*loads.CARD_PROVIDERS)},
        ),
        "dim_store_details": _keep_cells(
            stores, {"lat": web | ~F.col("lat").rlike(loads.JUNK_LAT_PATTERN), "locality": web | F.col("locality").rlike(text.PLACE_PATTERN)}
        ),
        "dim_products": _keep_cells(
            products, {"removed": F.col("removed").isin(*loads.AVAILABILITY_STATES), "category": F.col("category").rlike(text.CATEGORY_PATTERN)}
        ),
        "dim_date_times": _keep_cells(times, {"complete_timestamp": full_year, "year": full_year}),
    }
    conformed = {dim: conform(rows, dim) for dim, rows in kept.items()}
    conformed["dim_products"] = _keep_cells(conformed["dim_products"], {"weight_category": F.col("weight_in_kg").isNotNull()})
    return conformed


def with_stand_ins(dim: DataFrame, key: str, lost: DataFrame, rows: DataFrame) -> DataFrame:
    """A dimension and one row for each key that lost lines have and it lacks, marked ``stand_in``.

    A stand-in's cell holds the value on which all source ``rows`` with its key agree, nulls aside, or null.
    """
    keys = _lost_keys(lost, key)
    agreed = [F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in dim.columns if c != key]
    told = rows.join(keys, key, "left_semi").groupBy(key).agg(*agreed)
    stand_ins = keys.join(told, key, "left").withColumn("stand_in", F.lit(True))
    return dim.withColumn("stand_in", F.lit(False)).unionByName(stand_ins)


def rescued_sales(checked: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """All order lines with five keys, with their time, store and price; ``rescued`` if a stand-in row of ``dims`` was needed.

    Lines that the star has keep what it says. Only the others are joined, and only with stand-ins.
    """
    told = {"complete_timestamp": "complete_timestamp", "store_type": "store_type", "store_country": "country_code", "product_price": "product_price"}
    kept = checked.where(F.col(KEYS_OK).cast("string") == "true").select(*FACT_COLUMNS, *told, F.lit(False).alias("rescued"))
    lost = lost_lines(checked).dropna(subset=[column for column, _ in FOREIGN_KEYS]).select(*FACT_COLUMNS, *told)
    for key, dim in (("date_uuid", "dim_date_times"), ("store_code", "dim_store_details"), ("product_code", "dim_products")):
        own = {name: source for name, source in told.items() if source in dims[dim].columns}
        stand_ins = dims[dim].where("stand_in").select(key, *[F.col(source).alias(f"_{name}") for name, source in own.items()])
        lost = lost.join(stand_ins, key, "left").withColumns({name: F.coalesce(name, f"_{name}") for name in own})
    lines = kept.unionByName(lost.select(*FACT_COLUMNS, *told, F.lit(True).alias("rescued")))
    return lines.withColumnRenamed("store_country", "country_code")
