"""Merging fresh rows into keyed tables (update matched keys, insert new
ones, never delete).

A merge is one grouping by key over the current table and the updates: the
row with the greatest ordering value wins, with the whole row as tie-break,
so merging the same updates again, or in another order, gives the same
table. The grouping is a partial aggregate, so a hot key costs one
candidate per task before the shuffle.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import codes
from tillstar.plans.loads import STORE_COLUMNS, USER_COLUMNS, clean_stores, clean_users
from tillstar.plans.warehouse import new_version
from tillstar.sources.storage import list_names, read_marker, write_marker


def merge_latest(target: DataFrame | None, updates: DataFrame, key: str | tuple[str, ...], order: str) -> DataFrame:
    """Per ``key`` without nulls, the row (of ``target`` or ``updates``) with the
    greatest ``order``; keys only in ``target`` are kept."""
    keys = [key] if isinstance(key, str) else list(key)
    rows = updates if target is None else target.unionByName(updates)
    others = [c for c in rows.columns if c not in (*keys, order)]
    best = rows.dropna(subset=keys).groupBy(*keys).agg(F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_best"))
    return best.select(*keys, F.col(f"_best.{order}").alias(order), *[F.col(f"_best.{c}").alias(c) for c in others])


@dataclass
class MergeTable:
    """A keyed Parquet table whose versions are written side by side; a
    pointer file names the current one, so readers never see a partial merge."""

    spark: SparkSession
    root: str
    key: str | tuple[str, ...]
    order: str
    _lock: threading.Lock = field(default_factory=threading.Lock, repr=False)

    def _current_version(self) -> str | None:
        names = [n for n in list_names(self.spark, f"{self.root}/published") if n.endswith(".version")]
        if not names:
            return None
        return read_marker(self.spark, f"{self.root}/published/{names[-1]}").strip()

    def current(self) -> DataFrame | None:
        version = self._current_version()
        return None if version is None else self.spark.read.parquet(f"{self.root}/versions/{version}")

    def merge(self, updates: DataFrame) -> DataFrame:
        """Update matched keys and insert new ones in one pass; returns the
        new current table."""
        with self._lock:
            merged = merge_latest(self.current(), updates, self.key, self.order)
            version = new_version(after=self._current_version())
            merged.write.mode("overwrite").parquet(f"{self.root}/versions/{version}")
            write_marker(self.spark, f"{self.root}/published/{version}.version", version)
            return self.spark.read.parquet(f"{self.root}/versions/{version}")


def store_updates(responses: DataFrame) -> DataFrame:
    """Cleaned store rows with the time of the reply each was taken from."""
    return clean_stores(responses, with_received_at=True).kept


def merge_store_details(spark: SparkSession, root: str, responses: DataFrame) -> DataFrame:
    """The stored store table at ``root`` after merging every fetched store by
    store code, the row from the latest reply winning."""
    merged = MergeTable(spark, root, "store_code", "received_at").merge(store_updates(responses))
    return merged.select("store_code", *[c for c in STORE_COLUMNS if c != "store_code"])


def user_updates(raw_users: DataFrame) -> DataFrame:
    """Cleaned users keyed by canonical user id (rows without one left out)."""
    users = clean_users(raw_users).kept
    return users.withColumn("user_uuid", codes.canonical_uuid(F.col("user_uuid"))).filter(
        F.col("user_uuid").isNotNull()
    )


def merge_users(spark: SparkSession, root: str, raw_users: DataFrame) -> DataFrame:
    """The stored user table at ``root`` after merging cleaned users by
    canonical id, the row with the largest index winning."""
    merged = MergeTable(spark, root, "user_uuid", "index").merge(user_updates(raw_users))
    return merged.select("user_uuid", *[c for c in USER_COLUMNS if c != "user_uuid"])
