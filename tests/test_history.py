"""Versions of store details. All stores and replies are made up for the tests."""

import datetime as dt
import itertools
import random

from builders import store_body
from tillstar.plans.history import StoreHistory, observed_stores, store_versions
from tillstar.sources.tables import RAW_SCHEMAS

T0 = dt.datetime(2023, 1, 1)


def reply(number, day, code="AB-1", staff="10", status=200, locality="Town", **extra):
    return (number, 1, status, T0 + dt.timedelta(days=day), store_body(code, locality, "Local", "DE", staff=staff, **extra) if status == 200 else "no")


REPLIES = [
    reply(1, 0), reply(1, 1), reply(1, 2, staff="12"), reply(1, 3), reply(1, 4, status=404), reply(1, 5),
    reply(1, 6, locality="NULL"), reply(2, 5, staff="7"), reply(2, 8, code="no code"), reply(3, 2, code="CD-1"),
    (4, 1, 200, T0, "[1]"), reply(1, 9, staff="10", address=None), reply(1, 10, staff="10", address=None),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["store_responses"])


def spans(versions):
    day = lambda t: None if t is None else (t - T0).days
    return sorted((r.store_code, day(r.valid_from), day(r.valid_to), r.store_number, r.staff_numbers, r.address, r.is_current) for r in versions.collect())


EXPECTED = [
    ("AB-1", 0, 2, 1, 10, "1 Road", False), ("AB-1", 2, 3, 1, 12, "1 Road", False), ("AB-1", 3, 5, 1, 10, "1 Road", False),
    ("AB-1", 5, 9, 2, 7, "1 Road", False), ("AB-1", 9, None, 1, 10, None, True), ("CD-1", 2, None, 3, 10, "1 Road", True),
]


def test_versions(spark):
    assert spans(store_versions(observed_stores(frame(spark, REPLIES)))) == EXPECTED
    assert store_versions(observed_stores(frame(spark, []))).count() == 0


def test_replies_may_come_in_any_order_and_twice(spark, scratch_dir):
    rng = random.Random(1)
    for k in range(3):
        rows = rng.sample(REPLIES, len(REPLIES))
        kept = StoreHistory(spark, f"{scratch_dir}/{k}")
        for start, end in itertools.pairwise([0, 4, 9, len(rows)]):
            kept.merge(frame(spark, rows[start:end]))
        kept.merge(frame(spark, rows[2:6]))
        assert spans(kept.versions()) == EXPECTED
    assert kept.current().count() == 2


def test_later_run_wins_between_equal_replies(spark, scratch_dir):
    for k, order in enumerate([(0, 1), (1, 0)]):
        kept = StoreHistory(spark, f"{scratch_dir}/{k}")
        for run in order:
            kept.merge(frame(spark, [reply(1, 0, staff=str(run + 5))]), run)
        assert [r.staff_numbers for r in kept.current().collect()] == [6]
