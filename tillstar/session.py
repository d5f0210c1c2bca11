"""Session settings the jobs are planned around.

The jobs rely on adaptive query execution: it re-plans joins from runtime
sizes (a dimension becomes a broadcast only when it is measured small), splits
skewed join partitions (a store, product or user holding a large share of the
sales) and coalesces small shuffle partitions. These are Spark's defaults in
recent versions; ``apply_recommended`` sets them explicitly so a cluster
configured otherwise still plans the same way.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # The checked fact is written split into two partitions (keys hold or
    # not); concurrent writers let each task write both without first
    # sorting its rows by partition value.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def apply_recommended(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Set the recommended runtime settings (and any ``overrides``) on
    ``spark``; returns the session."""
    for key, value in {**RECOMMENDED, **(overrides or {})}.items():
        spark.conf.set(key, value)
    return spark


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 * 1024 * 1024, minimum: int = 8) -> int:
    """A starting number of shuffle partitions for ``input_bytes`` of input,
    about ``target_bytes`` each; adaptive execution coalesces from there."""
    return max(minimum, -(-input_bytes // target_bytes))
