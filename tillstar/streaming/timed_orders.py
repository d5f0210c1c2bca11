"""Order lines and sale-time records that stream in side by side, in any order.

Both are stored as they arrive, so whichever comes first waits for the other on disk, for
as long as it takes. Each micro-batch joins its new lines with all records, and
its new records with the lines before them, and publishes what matches at once. A
later record may still name another time for a sale that was published; such
sales are told apart when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.codes import canonical_uuid, uuid_bytes, uuid_text
from tillstar.plans.loads import ORDER_COLUMNS, clean_date_events, clean_orders
from tillstar.plans.warehouse import broadcast_if_small
from tillstar.sources.sinks import read_version, replace_parquet_table
from tillstar.streaming.orders import StreamPaths, publish_batch, read_batches

IS_LINE = "is_line"


def _lines(arrived: DataFrame) -> DataFrame:
    return arrived.where(IS_LINE).select(*ORDER_COLUMNS)


def _times(arrived: DataFrame) -> DataFrame:
    """Each sale's distinct times."""
    return arrived.where(f"NOT {IS_LINE}").groupBy("date_uuid").agg(F.collect_set("complete_timestamp").alias("times"))


def match_arrivals(arrived: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Order lines with each distinct time of their sale, as far as ``arrived`` lines or records make new matches."""
    if earlier is None:
        matched = _lines(arrived).join(_times(arrived), "date_uuid")
    else:
        known = _times(earlier).withColumnRenamed("times", "known")
        new_times = _times(arrived).join(known, "date_uuid", "left").withColumn("times", F.array_except("times", F.coalesce("known", F.array())))
        matched = _lines(arrived).join(_times(earlier.unionByName(arrived)), "date_uuid").unionByName(
            _lines(earlier).join(new_times.drop("known"), "date_uuid")
        )
    return matched.select(*ORDER_COLUMNS, F.explode("times").alias("complete_timestamp"))


def start_timed_orders(orders: DataFrame, events: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Publish each order line with each distinct time that records name for its sale.

    Nothing is given up for lateness. What has arrived is kept in tables, not in the
    executors' memory. Each micro-batch reads it again, so let a stream that never ends take in few large batches.
    """
    sale = uuid_bytes(canonical_uuid(F.col("date_uuid"))).alias("date_uuid")
    lines = clean_orders(orders).kept.select(*[sale if c == "date_uuid" else c for c in ORDER_COLUMNS], F.lit(True).alias(IS_LINE))
    records = clean_date_events(events).kept.select(sale, "complete_timestamp", F.lit(False).alias(IS_LINE))
    arrivals = lines.unionByName(records, allowMissingColumns=True).where("date_uuid IS NOT NULL")

    def publish(batch: DataFrame, batch_id: int) -> None:
        root = paths.sink("arrivals")
        publish_batch(batch, root, batch_id)
        spark = batch.sparkSession
        matched = match_arrivals(read_batches(spark, root, batch_id, batch_id + 1), read_batches(spark, root, stop=batch_id))
        publish_batch(matched.withColumn("date_uuid", uuid_text(F.col("date_uuid"))), paths.sink("timed_orders"), batch_id)

    writer = arrivals.writeStream.foreachBatch(publish).option("checkpointLocation", paths.checkpoint("timed_orders"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def timed_orders(spark: SparkSession, paths: StreamPaths) -> tuple[DataFrame, DataFrame]:
    """Lines whose sale has one time, and those set aside because records name several (one row for each time)."""
    matched, records = read_batches(spark, paths.sink("timed_orders")), read_batches(spark, paths.sink("arrivals")).where(f"NOT {IS_LINE}")
    times = records.groupBy("date_uuid").agg(F.min("complete_timestamp").alias("first"), F.max("complete_timestamp").alias("last"))
    root = paths.sink("disputed_sales")
    version = replace_parquet_table(times.where("first < last").select(uuid_text(F.col("date_uuid")).alias("date_uuid")), root)
    disputed = broadcast_if_small(read_version(spark, root, version))
    return matched.join(disputed, "date_uuid", "left_anti").select(matched.columns), matched.join(disputed, "date_uuid", "left_semi").select(matched.columns)
