"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included, next to every one of its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node, the smallest node that links lead to.

    ``links`` has two integer columns of node ids; order, repeats and links of
    a node to itself don't matter, and links with a null end are ignored.
    Returns ``node`` and ``component``; nodes without links are absent.

    Each round moves links to smaller nodes in two steps: first from larger
    neighbours, then from smaller ones. Links then form ever flatter stars, so
    the number of rounds grows with the logarithm of the longest chain. There is no
    limit on it: rounds end when the links no longer change. They are
    checkpointed, and only their count and checksum reach the driver.
    """
    a, b = links.columns
    current = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b").distinct().checkpoint()
    seen = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        stars = _nearest(down)
        small = stars.select("a", F.col("least").alias("b")).unionByName(stars.select(F.col("b").alias("a"), F.col("least").alias("b")))
        current = small.where("a <> b").distinct().checkpoint()
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
