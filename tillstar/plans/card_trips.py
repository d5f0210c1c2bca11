"""Cards that were in two places at once, or nearly so."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.codes import NUMBER_PATTERN
from tillstar.functions.dates import epoch_seconds

EARTH_RADIUS_KM = 6371.0


def distance_km(lat_1: Column, lon_1: Column, lat_2: Column, lon_2: Column) -> Column:
    """Great-circle distance of two points given in degrees, by the haversine formula."""
    half = F.pow(F.sin(F.radians(lat_2 - lat_1) / 2), 2) + F.cos(F.radians(lat_1)) * F.cos(F.radians(lat_2)) * F.pow(F.sin(F.radians(lon_2 - lon_1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _located(stores: DataFrame) -> DataFrame:
    """Stores other than the web store whose coordinates are plain numbers on the globe."""
    longitude, latitude = (F.when(F.col(c).rlike(NUMBER_PATTERN), F.col(c).try_cast("double")) for c in ("longitude", "latitude"))
    placed = stores.where(~F.col("locality").eqNullSafe("online")).select("store_code", longitude.alias("lon"), latitude.alias("lat"))
    return placed.where("abs(lon) <= 180 AND abs(lat) <= 90")


def impossible_card_trips(star: Mapping[str, DataFrame], max_kmh: float = 900.0) -> DataFrame:
    """Pairs of uses of a card in different stores that lie further apart than one can travel in the time between.

    No two places are more than half the globe apart, so two uses can only
    clash within the time which that takes. Uses are joined by card and by
    spans of that length, each with its own span and the next one, so that a
    card with very many sales is spread over time.
    """
    if max_kmh <= 0:
        raise ValueError("max_kmh must be above 0")
    span = math.ceil(math.pi * EARTH_RADIUS_KM / max_kmh * 3600)
    uses = star["sales_lines"].select("card_number", "date_uuid", "store_code", epoch_seconds(F.col("complete_timestamp")).alias("at")).distinct()
    uses = uses.join(_located(star["dim_store_details"]), "store_code").withColumn("span", F.floor(F.col("at") / span))
    first = uses.select("card_number", F.explode(F.array("span", F.col("span") + 1)).alias("span"), F.struct("at", "date_uuid", "store_code", "lat", "lon").alias("a"))
    second = uses.select("card_number", "span", F.struct("at", "date_uuid", "store_code", "lat", "lon").alias("b"))
    hours = (F.col("b.at") - F.col("a.at")) / 3600.0
    km = distance_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    in_order = F.struct("a.at", "a.date_uuid", "a.store_code") < F.struct("b.at", "b.date_uuid", "b.store_code")
    pairs = first.join(second, ["card_number", "span"]).where((F.col("a.store_code") != F.col("b.store_code")) & in_order & (km > max_kmh * hours))
    return pairs.select(
        "card_number",
        F.col("a.date_uuid").alias("first_date_uuid"), F.col("a.store_code").alias("first_store_code"),
        F.col("b.date_uuid").alias("second_date_uuid"), F.col("b.store_code").alias("second_store_code"),
        km.alias("km"), hours.alias("hours"),
    )
