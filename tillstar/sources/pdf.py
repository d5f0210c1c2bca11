"""Tables printed on PDF pages, as a Spark job over a folder of PDF files.

Files are read as binary records and handed, one file at a time, to an
extractor run on the executors with ``mapInPandas``; the extractor is any
function from PDF bytes to a list of (page number, pandas DataFrame of text
cells). No PDF library ships with this package: callers pass the extractor
of their choice. Pages are stacked by column name, so a page missing a
column contributes nulls there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

Extractor = Callable[[bytes], list[tuple[int, pd.DataFrame]]]


def pdf_table_scan(spark: SparkSession, path: str, columns: list[str], extractor: Extractor) -> DataFrame:
    """One row per table row of every page of every PDF under ``path``, with
    ``path``, ``page`` and the named text columns."""
    schema = T.StructType(
        [T.StructField("path", T.StringType(), False), T.StructField("page", T.IntegerType(), False)]
        + [T.StructField(c, T.StringType(), True) for c in columns]
    )
    out_cols = [f.name for f in schema.fields]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for page, table in extractor(bytes(content)):
                    frame = table.reindex(columns=columns).astype(object)
                    frame = frame.where(frame.notna(), None)
                    frame.insert(0, "page", int(page))
                    frame.insert(0, "path", file_path)
                    yield frame[out_cols]

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.pdf").load(path).select("path", "content")
    return files.mapInPandas(extract, schema)
