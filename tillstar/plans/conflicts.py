"""Conflicts that show only across deliveries: cards that several customers
pay with, and store codes that several store numbers answer with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import codes

TOO_MANY_REQUESTS = 429


def current_lines(orders: DataFrame, later: DataFrame) -> DataFrame:
    """All later order lines, and those earlier ones whose ``index`` no later line has."""
    return later.unionByName(orders.join(later.select("index").distinct(), "index", "left_anti"))


def card_reuse(lines: DataFrame) -> DataFrame:
    """Cards that two or more customers pay with: one row per card and customer.

    Customers are told apart by canonical id. Lines without one, or whose card
    number isn't all digits, are left out. Lines are counted per card and
    customer first, so a card with very many lines costs no more than others.
    """
    card, customer = codes.valid_digits(F.col("card_number")), codes.canonical_uuid(F.col("user_uuid"))
    used = lines.select(card.alias("card_number"), customer.alias("user_uuid")).dropna().groupBy("card_number", "user_uuid").agg(F.count("*").alias("lines"))
    shared = used.groupBy("card_number").agg(F.count("*").alias("customers")).where("customers > 1")
    return used.join(shared, "card_number").select("card_number", "user_uuid", "lines", "customers")


def store_code_conflicts(first: DataFrame, refetches: DataFrame) -> DataFrame:
    """Store codes that replies for two or more store numbers hold: one row per code and number.

    ``still_holds`` says whether the number's latest reply, requests turned away
    for their rate aside, is a success with this code. At equal times the
    reply from ``refetches`` is the later one.
    """
    replies = first.withColumn("run", F.lit(0)).unionByName(refetches.withColumn("run", F.lit(1)))
    # Keys are null for a body that isn't one whole JSON object.
    is_object = F.json_object_keys("body").isNotNull()
    code = F.when((F.col("http_status") == 200) & is_object, codes.valid_store_code(F.get_json_object("body", "$.store_code")))
    coded = replies.select("store_number", "received_at", "run", "http_status", code.alias("store_code"))
    latest = (
        coded.where(F.col("http_status") != TOO_MANY_REQUESTS)
        .groupBy("store_number")
        .agg(F.max(F.struct("received_at", "run", "store_code")).alias("latest"))
        .select("store_number", F.col("latest.store_code").alias("latest_code"))
    )
    held = coded.dropna(subset=["store_code"]).groupBy("store_code", "store_number").agg(
        F.count("*").alias("replies"), F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen")
    )
    contested = held.groupBy("store_code").agg(F.count("*").alias("numbers")).where("numbers > 1").select("store_code")
    still = F.coalesce(F.col("latest_code") == F.col("store_code"), F.lit(False)).alias("still_holds")
    return held.join(contested, "store_code").join(latest, "store_number", "left").select("store_code", "store_number", "replies", "first_seen", "last_seen", still)
