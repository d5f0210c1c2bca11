"""Small file-system helpers over the Hadoop FileSystem API.

They work for any path Spark can write (local, HDFS, object stores), which is
what snapshot publishing needs: existence checks, listing, and tiny marker
files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty when it is absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files under ``paths``."""
    digest = hashlib.sha256()
    for path in sorted(paths):
        fs, hpath = _fs_and_path(spark, path)
        if not fs.exists(hpath):
            continue
        listed, found = fs.listFiles(hpath, True), []
        while listed.hasNext():
            status = listed.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
        digest.update("\n".join(sorted(found)).encode())
    return digest.hexdigest()


def write_marker(spark: SparkSession, path: str, content: str) -> None:
    """Create (or replace) a small text file at ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(content.encode("utf-8")))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def shared_work_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables and session snapshots, which all executors share.

    It is the session's ``spark.checkpoint.dir``, or the folder given to
    ``SparkContext.setCheckpointDir``. Without either there is no folder that
    is safe to write to, so the call fails.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder all executors share")
    return configured.rstrip("/")
