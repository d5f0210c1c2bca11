"""Cards used in two far places at once. All rows are made up for the tests."""

import datetime as dt
import itertools
import math
import random

import pytest
from tillstar.plans.card_trips import impossible_card_trips

PLACES = {"LO-1": ("-0.12", "51.5"), "NY-1": ("-74.0", "40.7"), "BE-1": ("13.4", "52.5"), "BE-2": ("13.4", "52.5"), "SY-1": ("151.2", "-33.9")}
UNPLACED = {"WE-1": ("1", "1", "online"), "XX-1": ("east", "51.5", "Town"), "XX-2": ("200", "51.5", "Town"), "XX-3": (None, "51.5", None)}


def km(a, b):
    """Angle between two directions, another formula than the library's."""
    (x1, y1), (x2, y2) = ([math.radians(float(v)) for v in PLACES[s]] for s in (a, b))
    p, q = ((math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y)) for x, y in ((x1, y1), (x2, y2)))
    return 6371 * math.atan2(math.hypot(*(p[i - 2] * q[i - 1] - p[i - 1] * q[i - 2] for i in range(3))), sum(u * v for u, v in zip(p, q, strict=True)))


@pytest.fixture(scope="module")
def lines():
    rng, start = random.Random(5), dt.datetime(2020, 3, 28)
    uses = [(card, f"d{k:04}", rng.choice([*PLACES, *UNPLACED]), start + dt.timedelta(minutes=rng.randrange(20_000))) for card in ("busy", "a", "b") for k in range(150 if card == "busy" else 12)]
    uses += [("still", "d1", "BE-1", start), ("still", "d2", "BE-2", start), ("twice", "d2", "BE-1", start), ("twice", "d1", "NY-1", start)]
    return uses + uses[:20]


def star(spark, lines):
    stores = [(s, x, y, "Town") for s, (x, y) in PLACES.items()] + [(s, *rest) for s, rest in UNPLACED.items()]
    return {
        "sales_lines": spark.createDataFrame(lines, "card_number string, date_uuid string, store_code string, complete_timestamp timestamp_ntz"),
        "dim_store_details": spark.createDataFrame(stores, "store_code string, longitude string, latitude string, locality string"),
    }


@pytest.mark.parametrize("speed", [900.0, 100.0, 20000.0])
def test_equals_all_pairs(spark, lines, speed):
    expected = {}
    for (card, d1, s1, t1), (other, d2, s2, t2) in itertools.permutations(set(lines), 2):
        if card == other and s1 in PLACES and s2 in PLACES and s1 != s2 and (t1, d1, s1) < (t2, d2, s2):
            hours = (t2 - t1).total_seconds() / 3600
            if km(s1, s2) > max(speed * hours, 1e-6):
                expected[card, d1, s1, d2, s2] = (pytest.approx(km(s1, s2)), pytest.approx(hours))
    found = impossible_card_trips(star(spark, lines), speed).collect()
    assert len(found) == len(expected) > 1
    assert {tuple(r)[:5]: (r.km, r.hours) for r in found} == expected


def test_speed_must_be_positive(spark, lines):
    with pytest.raises(ValueError, match="max_kmh"):
        impossible_card_trips(star(spark, lines), 0)
