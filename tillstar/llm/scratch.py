"""Tables that operators write on the way to their results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.storage import shared_work_dir


def scratch_folder(spark: SparkSession) -> str:
    """A new folder name under the folder that the cluster shares for checkpoints."""
    return f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}"


def written(table: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage and outlives lost executors."""
    path = f"{scratch_folder(table.sparkSession)}/table"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
