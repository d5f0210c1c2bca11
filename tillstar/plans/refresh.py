"""Merging later deliveries into a published star without rebuilding it.

All order lines belong to buckets of neighbouring indexes: lines whose keys
hold and quarantined ones side by side. A delivery rewrites only the buckets it
touches: those of its own lines, and those with lines whose store has appeared or
gone. All other buckets are read from the snapshot. In a bucket, only delivered lines and those of
such stores have their keys checked again. Each step writes its tables to folders of its own and then adds one small
file that lists the current ones, so readers switch to all changes at once and
see the earlier star if a step fails. A step that was stopped has the same folders when
it is run again, also by another application, and skips the tables it has finished.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.codes import uuid_bytes, uuid_text
from tillstar.plans.loads import clean_orders
from tillstar.plans.star import DIMENSIONS, FACT, FACT_COLUMNS, conform
from tillstar.plans.warehouse import SALES_ATTRIBUTES, SALES_LINE_COLUMNS, UUID_KEYS, broadcast_if_small, check_fact
from tillstar.sources.storage import is_complete_table, list_names, read_marker, write_marker

STORES = "dim_store_details"

#: Order lines in a bucket, and tasks that write one.
BUCKET_LINES, BUCKET_TASKS = 1_000_000, 8

#: Stands for a step in the state: these buckets are still as the snapshot has them.
SNAPSHOT = "start"

# The stores' attributes change with the stores, so lines get them when they are read. So do
# those of products, which are few and would take a third of each line that is moved and written.
PRODUCTS = "dim_products"
READ_ATTRIBUTES = {**SALES_ATTRIBUTES[STORES], **SALES_ATTRIBUTES[PRODUCTS]}.values()
LINE_COLUMNS = ["index", "delivered", *[c for c in SALES_LINE_COLUMNS if c not in READ_ATTRIBUTES], "reject_column", "reject_rule"]


def _bucket() -> Column:
    return F.coalesce(F.floor(F.col("index") / BUCKET_LINES), F.lit(-1)).cast("long")


def latest_lines(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """The line that stands for each ``index`` ever delivered.

    Where several deliveries hold one index, the greatest line stays, so that
    their order doesn't matter.
    """
    row = F.struct(*FACT_COLUMNS)
    earlier = lines.where("delivered").select("index", *FACT_COLUMNS)
    both = earlier.unionByName(delivered.select("index", *FACT_COLUMNS))
    return both.groupBy("index").agg(F.max(row).alias("row")).select("index", "row.*").withColumn("delivered", F.lit(True))


@dataclass
class RefreshedStar:
    """A star at ``root`` that takes in deliveries; ``base`` holds the tables of the snapshot it starts from."""

    spark: SparkSession
    root: str
    base: Mapping[str, DataFrame]
    checked: DataFrame

    def _state(self) -> tuple[str, dict]:
        """Name and content of the newest published state."""
        names = list_names(self.spark, f"{self.root}/published")
        return (names[-1], json.loads(read_marker(self.spark, f"{self.root}/published/{names[-1]}"))) if names else ("", {"buckets": {}, "stores": None})

    def _lines(self, state: dict, buckets: list[int] | None = None) -> DataFrame:
        """Lines of all or some buckets: rewritten ones from their last step, the others from the snapshot."""
        columns = [*LINE_COLUMNS, "bucket", "keys_ok"]
        chosen = {b: step for b, step in state["buckets"].items() if buckets is None or int(b) in buckets}
        kept = [int(b) for b, step in chosen.items() if step == SNAPSHOT]
        lines = self.checked.withColumns({"delivered": F.lit(False), "bucket": _bucket()}).where(F.col("bucket").isin(kept)).select(columns)
        rewritten = [f"{self.root}/lines/step={step}/bucket={b}" for b, step in chosen.items() if step != SNAPSHOT]
        if not rewritten:
            return lines
        newer = self.spark.read.option("basePath", f"{self.root}/lines").parquet(*rewritten).select(columns)
        return newer.unionByName(lines) if kept else newer

    def _stores(self, state: dict) -> DataFrame:
        return self.base[STORES] if state["stores"] is None else self.spark.read.parquet(f"{self.root}/stores/{state['stores']}")

    def _write_lines(self, lines: DataFrame, step: str) -> dict[str, str]:
        """Write whole buckets, kept and quarantined lines apart, without the lines that a
        delivered one of the same ``index`` replaces; returns the buckets' numbers with the step."""
        path = f"{self.root}/lines/step={step}"
        if not is_complete_table(self.spark, path):
            task = ["bucket", "task"]
            placed = lines.withColumns({"bucket": _bucket(), "task": F.pmod(F.xxhash64("index"), F.lit(BUCKET_TASKS)), "keys_ok": F.col("reject_rule").isNull()})
            placed = placed.withColumns({c: uuid_bytes(F.col(c)) for c in UUID_KEYS}).repartition(*task)
            replaced = F.max("delivered").over(Window.partitionBy(*task, "index"))
            placed = placed.withColumn("replaced", replaced & F.col("index").isNotNull()).where("delivered OR NOT replaced")
            placed = placed.withColumns({c: uuid_text(F.col(c)) for c in UUID_KEYS}).select(*LINE_COLUMNS, "bucket", "keys_ok")
            placed.write.mode("overwrite").option("compression", "zstd").partitionBy("bucket", "keys_ok").parquet(path)
        return {name.removeprefix("bucket="): step for name in list_names(self.spark, path) if name.startswith("bucket=")}

    def _publish(self, after: str, state: dict) -> None:
        number = int(after.split("-")[0]) + 1 if after else 0
        write_marker(self.spark, f"{self.root}/published/{number:08d}-star.json", json.dumps(state))

    def start(self) -> None:
        """Publish the snapshot as the first state, once."""
        name, state = self._state()
        if not name:
            buckets = self.checked.select(_bucket().alias("bucket")).distinct().collect()
            self._publish(name, {"buckets": {str(row.bucket): SNAPSHOT for row in buckets}, "stores": None})

    def refresh(self, delivery: str, orders: DataFrame | None = None, stores: DataFrame | None = None) -> None:
        """Take in order lines, as the source delivers them, and the whole table of stores as it is now.

        ``delivery`` names the delivery: a stopped refresh goes on if it is called with the same name.
        """
        self.start()
        name, state = self._state()
        step = "s" + hashlib.sha256(f"{name} {delivery}".encode()).hexdigest()[:16]
        new = dict(state, buckets=dict(state["buckets"]))
        touched: set[int] = set()
        changed = None
        if stores is not None:
            path = f"{self.root}/stores/{step}"
            if not is_complete_table(self.spark, path):
                conform(stores, STORES).select(*self.base[STORES].columns).dropna(subset=["store_code"]).write.mode("overwrite").parquet(path)
            new["stores"] = step
            before, now = self._stores(state).select("store_code"), self._stores(new).select("store_code")
            lines = self._lines(state)
            new_codes, old_codes = now.join(before, "store_code", "left_anti"), before.join(now, "store_code", "left_anti")
            changed = new_codes.unionByName(old_codes).distinct()
            appeared = lines.where("keys_ok = 'false'").join(new_codes, "store_code", "left_semi")
            gone = lines.where("keys_ok = 'true'").join(old_codes, "store_code", "left_semi")
            touched |= {row.bucket for row in appeared.select("bucket").unionByName(gone.select("bucket")).distinct().collect()}
        delivered = None
        if orders is not None:
            delivered = conform(clean_orders(orders).kept, FACT)
            touched |= {row.bucket for row in delivered.select(_bucket().alias("bucket")).distinct().collect()}
        if touched:
            lines = self._lines(state, sorted(touched))
            stay = lines if delivered is None else lines.where("not delivered")
            again = [] if delivered is None else [latest_lines(lines, delivered)]
            if changed is not None:
                again.append(stay.join(changed, "store_code", "left_semi").select("index", *FACT_COLUMNS, "delivered"))
                stay = stay.join(changed, "store_code", "left_anti")
            dims = {d: self._stores(new) if d == STORES else self.base[d] for d in DIMENSIONS}
            checked = check_fact(reduce(DataFrame.unionByName, again), dims)
            checked = checked.select(*LINE_COLUMNS).unionByName(stay.select(*LINE_COLUMNS))
            new["buckets"] |= self._write_lines(checked, step)
        self._publish(name, new)

    def kept_lines(self) -> DataFrame:
        """The order lines behind the fact as it is now, with their ``index``."""
        return self._lines(self._state()[1]).where("keys_ok = 'true'")

    def tables(self) -> dict[str, DataFrame]:
        """The star as it is now: the fact, its dimensions, ``sales_lines`` for the reports and ``order_rejects``."""
        _, state = self._state()
        lines, stores = self._lines(state), self._stores(state)
        kept = lines.where("keys_ok = 'true'")
        sales = kept
        for dim, table in ((STORES, stores), (PRODUCTS, self.base[PRODUCTS])):
            attributes = table.select(DIMENSIONS[dim][1], *[F.col(c).alias(name) for c, name in SALES_ATTRIBUTES[dim].items()])
            sales = sales.join(broadcast_if_small(attributes), DIMENSIONS[dim][1])
        return {d: self.base[d] for d in DIMENSIONS} | {
            STORES: stores,
            FACT: kept.select(*FACT_COLUMNS),
            "sales_lines": sales.select(*SALES_LINE_COLUMNS),
            "order_rejects": lines.where("keys_ok = 'false'").select("reject_column", "reject_rule", "index", *FACT_COLUMNS),
        }


def sales_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """How each month's sales changed between two states of the order lines.

    An order is all lines of one ``index``. It counts as added in a month where
    it had no line before, as withdrawn where it has none any more, and as corrected
    otherwise. Lines are summed per order and month before the two states meet.
    """

    def side(lines: DataFrame, own: int) -> DataFrame:
        pence, none = F.coalesce("line_pence", F.lit(0)).cast("long"), F.lit(0).cast("long")
        sums = {f"pence{k}": pence if k == own else none for k in (0, 1)} | {f"lines{k}": F.lit(int(k == own)) for k in (0, 1)}
        return lines.select("index", F.trunc("complete_timestamp", "month").alias("month_start"), *[c.alias(name) for name, c in sums.items()])

    orders = side(before, 0).unionByName(side(after, 1)).groupBy("month_start", "index").agg(*[F.sum(c).alias(c) for c in ("pence0", "pence1", "lines0", "lines1")])
    was, stays = F.col("lines0") > 0, F.col("lines1") > 0
    pounds = lambda pence: (F.sum(pence) / 100).cast("double")
    return orders.groupBy("month_start").agg(
        pounds(F.col("pence0")).alias("sales_before"), pounds(F.col("pence1")).alias("sales_after"),
        pounds(F.when(~was, F.col("pence1")).otherwise(0)).alias("added"), pounds(F.when(~stays, F.col("pence0")).otherwise(0)).alias("withdrawn"),
        pounds(F.when(was & stays, F.col("pence1") - F.col("pence0")).otherwise(0)).alias("corrected"),
    )
