"""Declared raw schemas of the six retail sources and a reader for them.

Sources are read with these schemas, never inferred, so a drifting file
fails loudly and text such as EANs or card numbers keeps its leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


RAW_SCHEMAS: dict[str, T.StructType] = {
    "legacy_users": T.StructType(
        [T.StructField("index", T.LongType(), True)]
        + _text(
            "first_name", "last_name", "date_of_birth", "company", "email_address", "address",
            "country", "country_code", "phone_number", "join_date", "user_uuid",
        )
    ),
    "card_details": T.StructType(
        _text("card_number", "expiry_date", "card_provider", "date_payment_confirmed")
        + [T.StructField("page", T.IntegerType(), True)]
    ),
    "store_responses": T.StructType(
        [
            T.StructField("store_number", T.LongType(), True),
            T.StructField("attempt", T.IntegerType(), True),
            T.StructField("http_status", T.IntegerType(), True),
            T.StructField("received_at", T.TimestampNTZType(), True),
            T.StructField("body", T.StringType(), True),
        ]
    ),
    "product_catalog": T.StructType(
        [T.StructField("index", T.LongType(), True)]
        + _text(
            "product_name", "product_price", "weight", "category", "EAN", "date_added", "uuid",
            "removed", "product_code",
        )
    ),
    "orders_table": T.StructType(
        [T.StructField("index", T.LongType(), True)]
        + _text("date_uuid", "first_name", "last_name", "user_uuid", "card_number", "store_code", "product_code")
        + [
            T.StructField("column_1", T.DoubleType(), True),
            T.StructField("product_quantity", T.LongType(), True),
        ]
    ),
    "date_events": T.StructType(_text("timestamp", "month", "year", "day", "time_period", "date_uuid")),
}

SOURCE_TABLES = list(RAW_SCHEMAS)

# Later deliveries, in the form of the tables they follow.
LATER_DELIVERIES = {"later_orders": "orders_table", "store_refetches": "store_responses"}

# Fields of one store API reply body, all read as text (JSON null is null).
STORE_BODY_SCHEMA = T.StructType(
    _text(
        "index", "address", "longitude", "lat", "store_code", "staff_numbers", "opening_date",
        "store_type", "latitude", "country_code", "continent", "locality",
    )
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stream_path(source_dir: str, name: str) -> str:
    """Path pattern a file stream of one table watches: the table's file or
    folder and any further files named after it."""
    return f"{source_dir.rstrip('/')}/{name}*.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's parallelism when its scan would
    yield fewer partitions (a source written as one large row group is read by
    a single task, and a plan without a shuffle would stay there). A large
    source already has at least that many splits and is left untouched, so
    this never adds a shuffle at scale."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= parallelism:
        return df.repartition(parallelism)
    return df


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table stored as Parquet under ``source_dir`` with its
    declared schema."""
    return spark.read.schema(RAW_SCHEMAS[LATER_DELIVERIES.get(name, name)]).parquet(table_path(source_dir, name))


def read_sources(spark: SparkSession, source_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """All (or the named) source tables of ``source_dir``, lazily."""
    return {n: read_source(spark, source_dir, n) for n in (names or SOURCE_TABLES)}
