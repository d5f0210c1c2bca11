"""File sources addressed by URI: pick the reader by extension.

``s3://bucket/key`` and ``https://bucket.<any host>/key`` are rewritten to the
``s3a://`` scheme Spark's Hadoop connector reads (the connector must be on the
classpath); plain paths and ``file://`` URIs are read as they are. Other
schemes and unknown extensions are refused.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.sources.sinks import read_current, replace_parquet_table

READERS = ("csv", "json", "parquet")


@dataclass(frozen=True)
class ObjectAddress:
    """Where an object lies: its bucket, its key and the key's extension in lower case."""

    bucket: str
    key: str
    format: str


def object_address(address: str) -> ObjectAddress:
    """Take apart ``s3://bucket/key`` or ``https://bucket.<any host>/key``; other schemes and extensions are refused."""
    parsed = urlparse(address)
    if parsed.scheme not in ("s3", "https") or not parsed.netloc or (parsed.scheme == "https" and "." not in parsed.netloc):
        raise ValueError(f"unsupported address {address!r}")
    key = parsed.path.removeprefix("/")
    return ObjectAddress(parsed.netloc if parsed.scheme == "s3" else parsed.netloc.split(".", 1)[0], key, _extension(address, key))


def _extension(uri: str, path: str) -> str:
    name = path.rsplit("/", 1)[-1]
    extension = name.rsplit(".", 1)[-1].lower() if "." in name else ""
    if extension not in READERS:
        raise ValueError(f"unsupported file type in {uri!r}")
    return extension


def resolve_uri(uri: str, buckets: Mapping[str, str] | None = None) -> tuple[str, str]:
    """(Spark-readable path, lower-case extension) of a source URI.

    ``buckets`` names folders that stand for buckets, for instance where one is
    mirrored or mounted; all others are read through ``s3a://``.
    """
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file", "s3a", "hdfs", "viewfs"):
        return uri, _extension(uri, parsed.path)
    found = object_address(uri)
    folder = (buckets or {}).get(found.bucket, f"s3a://{found.bucket}")
    return f"{folder.rstrip('/')}/{found.key}", found.format


def all_text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def files_with_broken_lines(spark: SparkSession, path: str | list[str]) -> tuple[list[str], list[str]]:
    """The CSV files under ``path`` without and with a quoted line break.

    Quotes inside a cell are doubled, so a line holds an odd number of them
    only if a quoted cell begins or ends there and spans lines.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), (F.regexp_count("value", F.lit('"')) % 2 == 1).alias("broken"))
    found = [(unquote(file), broken) for file, broken in lines.groupBy("file").agg(F.max("broken")).collect()]
    return sorted(f for f, broken in found if not broken), sorted(f for f, broken in found if broken)


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None, multi_line: bool | None = None) -> DataFrame:
    """CSV files with a header row, every column as text (leading zeros and
    literal ``NULL`` survive; cleaning decides what is missing).

    Large files are read in splits, which is wrong for a file with line breaks
    inside quotes. Such files are looked for first, and each is read whole by
    one task. ``multi_line`` settles it for all files without looking.
    """
    reader = spark.read.option("header", True).option("escape", '"')
    if columns is not None:
        reader = reader.schema(all_text_schema(columns)).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", False)
    if multi_line is not None:
        return reader.option("multiLine", multi_line).csv(path)
    whole, broken = files_with_broken_lines(spark, path)
    parts = [reader.option("multiLine", spans).csv(files) for files, spans in ((whole, False), (broken, True)) if files]
    if not parts:
        return reader.option("multiLine", False).csv(path)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """JSON holding records, one object per line, or with ``multi_line`` one
    array of objects per file; the schema is declared, never inferred."""
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def read_json_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """JSON holding one object keyed by column, each a ``{row: value}``
    object (pandas' default layout), turned into rows.

    Each file is one record; its cells are exploded and pivoted back into
    rows keyed by (file, row label), with the column list given so the pivot
    needs no extra pass.
    """
    cells_type = "map<string, map<string, string>>"
    files = spark.read.text(path, wholetext=True).select("value", F.col("_metadata.file_path").alias("_file"))
    cells = (
        files.select("_file", F.explode(F.from_json("value", cells_type)).alias("column", "rows"))
        .select("_file", "column", F.explode("rows").alias("row", "cell"))
    )
    table = cells.groupBy("_file", "row").pivot("column", columns).agg(F.first("cell"))
    return table.select(*columns)


JSON_LAYOUTS = ("lines", "document", "columns")


def json_layout(spark: SparkSession, path: str, columns: list[str]) -> str:
    """How JSON files hold their records, told by the first of them.

    ``lines``: one object per line. ``columns``: a single object with a key for
    each of ``columns``, all of whose values are objects. ``document``: an array
    of records, or one record, over any number of lines.
    """

    def is_columns(text: str) -> Column:
        cells = [F.coalesce(F.get_json_object(text, f"$['{c}']").startswith("{"), F.lit(False)) for c in columns]
        return reduce(Column.__and__, cells, F.lit(bool(columns)))

    lines = spark.read.text(path).where(F.trim("value") != "")
    first = lines.select(F.json_object_keys("value").isNotNull().alias("whole"), F.ltrim("value").startswith("[").alias("array"), is_columns("value").alias("columns")).head(2)
    if first and first[0].whole:
        return "columns" if len(first) == 1 and first[0].columns else "lines"
    if not first or first[0].array:
        return "document"
    return "columns" if spark.read.text(path, wholetext=True).select(is_columns("value")).head()[0] else "document"


def read_json_any(spark: SparkSession, path: str, columns: list[str], layout: str | None = None) -> DataFrame:
    """JSON records as text columns, in one of ``JSON_LAYOUTS``; without a ``layout``, ``json_layout`` finds it."""
    layout = layout or json_layout(spark, path, columns)
    if layout not in JSON_LAYOUTS:
        raise ValueError(f"unknown JSON layout {layout!r}")
    if layout == "columns":
        return read_json_columns(spark, path, columns)
    return read_json_records(spark, path, all_text_schema(columns), multi_line=layout == "document")


def read_uri(spark: SparkSession, uri: str, columns: list[str], buckets: Mapping[str, str] | None = None) -> DataFrame:
    """Read a source file by URI with the reader its extension names, every
    column as text."""
    path, extension = resolve_uri(uri, buckets)
    if extension == "csv":
        return read_csv_text(spark, path, columns)
    if extension == "json":
        return read_json_any(spark, path, columns)
    return spark.read.parquet(path).select(*[F.col(c).cast("string").alias(c) for c in columns])


def ingest_objects(spark: SparkSession, objects: Mapping[str, list[str]], tables: str, buckets: Mapping[str, str] | None = None) -> DataFrame:
    """Write each object's records as a raw table of text columns, and report them.

    ``objects`` maps the address of each object to its columns. All addresses
    are checked before anything is read. Each object becomes a new version of
    the table named after its bucket and key under ``tables``, so that an object
    asked for at several addresses has one table.

    Returns:
        ``address``, ``bucket``, ``key``, ``format`` and ``row_count``, one row for each address.
    """
    addresses = {address: object_address(address) for address in objects}
    counts = []
    for address, columns in objects.items():
        found = addresses[address]
        root = f"{tables}/{found.bucket}/{found.key}"
        replace_parquet_table(read_uri(spark, address, columns, buckets), root)
        counts.append((address, found.bucket, found.key, found.format, read_current(spark, root).count()))
    return spark.createDataFrame(counts, "address string, bucket string, key string, format string, row_count long")
