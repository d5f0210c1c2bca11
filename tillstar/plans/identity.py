"""Grouping user rows that belong to one person.

Rows are linked when they share a canonical user id or a normalised e-mail
address; groups are the connected components of those links. Rows that share a
value are linked to the smallest of them, so a value that very many rows have
costs one link for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import codes
from tillstar.operators.components import connected_components


def link_keys(users: DataFrame) -> DataFrame:
    """(index, key) edges: ``u:<canonical uuid>`` and ``e:<email>``."""
    uuid = codes.canonical_uuid(F.col("user_uuid"))
    email = F.lower(F.trim(F.col("email_address")))
    by_uuid = users.select("index", F.concat(F.lit("u:"), uuid).alias("key"))
    by_email = users.select("index", F.concat(F.lit("e:"), email).alias("key"))
    return by_uuid.unionByName(by_email).filter(F.col("key").isNotNull()).distinct()


def user_identity_groups(users: DataFrame) -> DataFrame:
    """Per cleaned user row: the smallest index of its identity group and the
    group's size."""
    keys = link_keys(users).checkpoint()
    smallest = keys.groupBy("key").agg(F.min("index").alias("smallest"))
    components = connected_components(keys.join(smallest, "key").select("index", "smallest"))
    nodes = users.select("index").distinct()
    labels = nodes.join(components, F.col("index") == F.col("node"), "left").select(
        "index", F.coalesce("component", "index").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").select(
        "index", F.col("label").alias("identity_index"), "group_size"
    )
