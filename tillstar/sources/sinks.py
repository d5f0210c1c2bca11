"""Writing tables that replace earlier ones without deleting anything.

A replaced Parquet table is a new version folder under the table's root plus
a pointer file naming it; readers follow the newest pointer, so they never
see a half-written table and earlier versions stay readable until someone
chooses to clean them up.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.storage import list_names, read_marker, write_marker


def replace_parquet_table(df: DataFrame, root: str, version: str | None = None) -> str:
    """Write ``df`` as the new current version of the table at ``root``;
    returns the version. A version folder is written only once."""
    if version is None:
        stamp = _dt.datetime.now(_dt.UTC).strftime("%Y%m%dT%H%M%S%f")
        latest = current_version(df.sparkSession, root)
        if latest is not None and stamp <= latest[: len(stamp)]:
            stamp = latest[: len(stamp)] + "0"
        version = f"{stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{root}/versions/{version}")
    write_marker(df.sparkSession, f"{root}/published/{version}.version", version)
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    names = [n for n in list_names(spark, f"{root}/published") if n.endswith(".version")]
    if not names:
        return None
    return read_marker(spark, f"{root}/published/{names[-1]}").strip()


def read_version(spark: SparkSession, root: str, version: str) -> DataFrame:
    return spark.read.parquet(f"{root}/versions/{version}")


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the table at ``root``."""
    version = current_version(spark, root)
    if version is None:
        raise LookupError(f"no version of {root} is published")
    return read_version(spark, root, version)
