"""The history of each store's details, from every reply about it.

What is stored is one cleaned reply per store code and time. Versions are runs
of replies with the same details, so a reply that comes in late simply takes its place
in the order of time: it may begin a version, split one or change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions import codes
from tillstar.plans.loads import STORE_COLUMNS, check_store_replies
from tillstar.plans.upserts import MergeTable

DETAILS = [c for c in STORE_COLUMNS if c != "store_code"]


def observed_stores(responses: DataFrame, run: int = 0) -> DataFrame:
    """What each successful reply says about its store, cleaned on its own.

    Replies that the store load would drop, that aren't a JSON object or that hold no valid
    store code are left out. ``precedence`` decides between replies about one
    code at one time: the largest store number first, then the larger ``run``.
    """
    replies = responses.where((F.col("http_status") == 200) & F.json_object_keys("body").isNotNull())
    stores = check_store_replies(replies, ("received_at",)).kept
    stores = stores.withColumn("store_code", codes.valid_store_code(F.col("store_code"))).dropna(subset=["store_code"])
    return stores.withColumn("precedence", F.struct("store_number", F.lit(run).alias("run")))


def store_versions(observed: DataFrame) -> DataFrame:
    """Runs of observations with equal details, each with the time from which and until which it held.

    A store's observations are few, one for each fetch run, so they are put in order within one task.
    """
    in_time = Window.partitionBy("store_code").orderBy("received_at")
    details = F.struct(*DETAILS)
    starts = observed.withColumn("same", F.lag(details).over(in_time).eqNullSafe(details)).where("not same")
    versions = starts.withColumn("valid_to", F.lead("received_at").over(in_time))
    return versions.select(*STORE_COLUMNS, F.col("received_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


@dataclass
class StoreHistory:
    """The stored observations at ``root``; merging replies again, or in another order, gives the same history."""

    spark: SparkSession
    root: str

    def _table(self) -> MergeTable:
        return MergeTable(self.spark, self.root, ("store_code", "received_at"), "precedence")

    def merge(self, responses: DataFrame, run: int = 0) -> None:
        self._table().merge(observed_stores(responses, run))

    def versions(self) -> DataFrame:
        observed = self._table().current()
        if observed is None:
            raise LookupError(f"no replies have been merged into {self.root}")
        return store_versions(observed)

    def current(self) -> DataFrame:
        """The latest version of every store, with the columns of the store load."""
        return self.versions().where("is_current").select(*STORE_COLUMNS)
