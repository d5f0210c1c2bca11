import datetime as dt
import json

from builders import uid
from tillstar import jobs
from tillstar.plans import conflicts
from tillstar.sources.tables import RAW_SCHEMAS


def orders(spark, rows):
    """Order lines from (index, user_uuid, card_number); all values are made up for the test."""
    whole = [(index, None, None, None, user, card, None, None, None, 1) for index, user, card in rows]
    return spark.createDataFrame(whole, RAW_SCHEMAS["orders_table"])


def test_card_reuse(spark):
    earlier = orders(spark, [(1, uid(1), "0011"), (2, uid(2), "0011"), (2, uid(2), "0011"), (3, uid(3), "11"), (4, uid(1), "22"), (5, uid(4), None)])
    later = orders(spark, [(4, uid(3), "11"), (6, f" {uid(1).upper()} ", "0011"), (7, uid(5), "?11"), (8, None, "11"), (9, "no id", "11")])
    found = conflicts.card_reuse(conflicts.current_lines(earlier, later))
    assert sorted(map(tuple, found.collect())) == [("0011", uid(1), 2, 2), ("0011", uid(2), 2, 2)]
    assert conflicts.card_reuse(earlier.limit(0)).count() == 0


def test_store_code_conflicts(spark):
    def at(day):
        return dt.datetime(2023, 1, day)

    def replies(rows):
        whole = [(number, 1, status, at(day), body if body is None or body.startswith("[") else json.dumps({"store_code": body})) for number, status, day, body in rows]
        return spark.createDataFrame(whole, RAW_SCHEMAS["store_responses"])

    first = replies([(1, 200, 1, "A-1"), (2, 200, 1, "B-2"), (3, 200, 1, "NULL"), (4, 200, 1, "NULL"), (5, 200, 1, '[{"store_code": "A-1"}]')])
    later = replies([(1, 200, 1, "C-3"), (2, 200, 2, "A-1"), (2, 429, 3, "Z-9"), (6, 200, 2, "B-2"), (6, 404, 3, None), (7, 200, 2, "b-2")])
    found = conflicts.store_code_conflicts(first, later)
    assert sorted(map(tuple, found.collect())) == [
        ("A-1", 1, 1, at(1), at(1), False),
        ("A-1", 2, 1, at(2), at(2), True),
        ("B-2", 2, 1, at(1), at(1), False),
        ("B-2", 6, 1, at(2), at(2), False),
    ]


def test_conflicts_of_the_source_tables(spark, data_dir):
    cards = jobs.card_reuse(spark, f"{data_dir}/sf0.001").groupBy("card_number", "customers").count()
    assert cards.count() > 0 and cards.where("count <> customers or customers < 2").count() == 0
    stores = jobs.store_code_conflicts(spark, f"{data_dir}/sf0.001").groupBy("store_code").count()
    assert stores.count() > 0 and stores.where("count < 2").count() == 0
