"""Database sources over JDBC.

A table is read in parallel ranges of a numeric column (the row id), so each
task pulls one slice and no single connection streams the whole table. The
inventory job lists a schema's tables with their row counts, each counted by
the database itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    quote: str = '"',
) -> DataFrame:
    """Every row and column of ``table``; split into ``partitions`` ranges of
    ``partition_column`` when one is named. ``bounds`` (low, high) default to
    the column's min and max, asked of the database in one small query
    (the column name is quoted with ``quote``, standard SQL by default)."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    if bounds is None:
        col = f"{quote}{partition_column}{quote}"
        query = f"(SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {table}) bounds"
        row = spark.read.jdbc(url, query, properties=properties).first()
        bounds = (int(row[0] or 0), int(row[1] or 0))
    low, high = bounds
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=low,
        upperBound=high + 1,
        numPartitions=max(1, partitions),
        properties=properties,
    )


def table_names(spark: SparkSession, url: str, properties: dict[str, str], schema: str, catalog: str = "source_db") -> list[str]:
    """Names of the tables of ``schema``, listed through Spark's JDBC table
    catalog (registered under ``catalog`` for this session)."""
    prefix = f"spark.sql.catalog.{catalog}"
    spark.conf.set(prefix, "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog")
    spark.conf.set(f"{prefix}.url", url)
    for key, value in properties.items():
        spark.conf.set(f"{prefix}.{key}", value)
    return sorted(r["tableName"] for r in spark.sql(f"SHOW TABLES IN {catalog}.{schema}").collect())


def source_inventory(spark: SparkSession, url: str, properties: dict[str, str], tables: list[str]) -> DataFrame:
    """One row per table with its row count, each counted by the database."""
    parts = []
    for table in tables:
        counted = spark.read.jdbc(url, f"(SELECT COUNT(*) AS row_count FROM {table}) c", properties=properties)
        parts.append(counted.select(F.lit(table).alias("table_name"), F.col(counted.columns[0]).cast("long").alias("row_count")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def overwrite_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace ``table`` with the rows of ``df`` (no index column is added)."""
    df.write.mode("overwrite").jdbc(url, table, properties=properties)
