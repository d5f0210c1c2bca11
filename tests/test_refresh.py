"""Deliveries merged into a published star, and builds that go on after a stop. All rows are made up for the tests."""

import datetime as dt
import os
import random

import pytest
from builders import store_body, uid, write_sources
from tillstar.plans import refresh, reports, warehouse
from tillstar.plans.history import StoreHistory
from tillstar.plans.star import FACT_COLUMNS
from tillstar.sources.tables import RAW_SCHEMAS, read_source, read_sources


def line(index, store, product="P1-1", quantity=1, user=1, card="1001"):
    return (index, uid(201), None, None, uid(user), card, store, product, None, quantity)


T1 = dt.datetime(2023, 6, 1)
REPLIES = [(9, 1, 200, T1, store_body("NEW-9", "Town", "Outlet", "US")), (1, 1, 200, T1, store_body("AB-1", "Town", "Super", "DE"))]
LATER = [
    line(2, "AB-1", quantity=7),         # replaces both copies of index 2
    line(3, "AB-1", user=9),             # corrected to an unknown customer: leaves the fact
    line(7, "AB-1", quantity=3),         # corrected to a known one: joins it
    line(40, "NEW-9"), line(41, "NO-1"),  # new lines, one of a store that nobody knows
]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sources"))
    write_sources(spark, folder)
    # A line that is quarantined until its store is known.
    early = spark.createDataFrame([line(10, "NEW-9", quantity=5)], RAW_SCHEMAS["orders_table"])
    early.write.mode("append").parquet(f"{folder}/orders_table.parquet")
    built = warehouse.Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    version = built.publish(read_sources(spark, folder))
    history = StoreHistory(spark, str(tmp_path_factory.mktemp("history")))
    history.merge(read_source(spark, folder, "store_responses"))
    history.merge(spark.createDataFrame(REPLIES, RAW_SCHEMAS["store_responses"]), run=1)
    return built, version, history.current()


@pytest.fixture()
def star(spark, published, scratch_dir, monkeypatch):
    monkeypatch.setattr(refresh, "BUCKET_LINES", 4)
    built, version, _ = published
    return lambda name="star": refresh.RefreshedStar(spark, f"{scratch_dir}/{name}", built.tables(version), built.checked_lines(version))


def orders(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["orders_table"])


def fact(star):
    return sorted((r.store_code, r.product_code, r.user_uuid[-1], r.product_quantity or 0) for r in star.tables()["orders_table"].collect())


EXPECTED = sorted([
    ("WEB-1W", "P1-1", "1", 2), ("AB-1", "P1-1", "1", 7), ("CD-3", "P1-1", "2", 1), ("WEB-1W", "P1-3", "1", 0),
    ("AB-1", "P1-1", "1", 3), ("NEW-9", "P1-1", "1", 1), ("NEW-9", "P1-1", "1", 5),
])


def test_orders_move_between_fact_and_rejects(spark, published, star):
    own = star()
    own.start()
    assert len(fact(own)) == 6
    own.refresh("june", orders(spark, LATER), published[2])
    assert fact(own) == EXPECTED
    rejects = {(r["index"], r.reject_column, r.reject_rule) for r in own.tables()["order_rejects"].collect()}
    assert {(3, "user_uuid", "orphan"), (41, "store_code", "orphan"), (8, "date_uuid", "null_key")} <= rejects
    # Reports see the stores as they are now.
    types = {r.store_type: r.total_sales for r in reports.store_type_share(own.tables()).collect()}
    assert types["Outlet"] == 60.0 and types["Super"] == 100.0


def test_rewritten_lines_leave_product_attributes_to_the_products(spark, published, star):
    own = star()
    own.refresh("june", orders(spark, LATER), published[2])
    assert not {"category", "product_price", "store_type"} & set(spark.read.parquet(f"{own.root}/lines").columns)
    lines = own.tables()["sales_lines"]
    assert lines.count() == len(EXPECTED) and {r.category for r in lines.collect()} == {"homeware", "toys-and-games"}


def test_portions_order_and_repeats_give_the_same_fact(spark, published, star):
    rng = random.Random(3)
    for k in range(2):
        own, rows = star(f"star{k}"), rng.sample(LATER, len(LATER))
        own.refresh("a", orders(spark, rows[:2]), published[2] if k else None)
        own.refresh("b", orders(spark, rows[2:]))
        own.refresh("c", orders(spark, rows[1:3]), published[2])
        assert fact(own) == EXPECTED


def test_only_touched_buckets_are_rewritten(spark, published, star):
    own = star()
    own.start()
    own.refresh("one", orders(spark, [line(5, "AB-1")]))
    assert {b for b, step in own._state()[1]["buckets"].items() if step != "start"} == {"1"}
    own.refresh("stores", stores=published[2])
    steps = own._state()[1]["buckets"]
    assert steps["0"] == "start" and steps["1"] != "start" and steps["2"] not in ("start", steps["1"])


@pytest.mark.parametrize("at", ["_write_lines", "_publish"])
def test_a_stopped_refresh_keeps_the_old_star_and_goes_on(spark, published, star, monkeypatch, at):
    own = star()
    own.start()
    before = fact(own)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(refresh.RefreshedStar, at, stop)
        with pytest.raises(KeyboardInterrupt):
            own.refresh("june", orders(spark, LATER), published[2])
    assert fact(star()) == before
    stores = f"{own.root}/stores/{os.listdir(f'{own.root}/stores')[0]}/_SUCCESS"
    written = os.stat(stores).st_mtime_ns
    star().refresh("june", orders(spark, LATER), published[2])
    assert fact(own) == EXPECTED and os.stat(stores).st_mtime_ns == written


def test_a_stopped_build_goes_on_with_the_same_tables(spark, published, tmp_path, monkeypatch):
    folder = write_sources(spark, str(tmp_path / "sources"))
    root, write = str(tmp_path / "warehouse"), warehouse._write

    def stopping(df, path, **more):
        if path.endswith("sales_checked"):
            raise KeyboardInterrupt
        return write(df, path, **more)

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "_write", stopping)
        with pytest.raises(KeyboardInterrupt):
            warehouse.publish_from(warehouse.Warehouse(spark, root), folder)
    assert warehouse.Warehouse(spark, root).current_version() is None
    (begun,) = os.listdir(f"{root}/snapshots")
    done = f"{root}/snapshots/{begun}/dim_users/_SUCCESS"
    written = os.stat(done).st_mtime_ns
    again = warehouse.Warehouse(spark, root)
    assert warehouse.publish_from(again, folder) == begun and os.stat(done).st_mtime_ns == written
    assert again.table("orders_table").select(*FACT_COLUMNS).count() == 6
    # A finished build isn't taken up again, nor is one of other files.
    assert warehouse.publish_from(again, folder) != begun


def test_only_changed_lines_are_checked_again(spark, star, published, monkeypatch):
    own, check, indexes = star("partly"), refresh.check_fact, []

    def noting(lines, dims):
        indexes.extend(r["index"] for r in lines.collect())
        return check(lines, dims)

    own.start()
    assert not os.path.exists(f"{own.root}/lines")  # the snapshot isn't copied
    monkeypatch.setattr(refresh, "check_fact", noting)
    own.refresh("june", orders(spark, LATER), published[2])
    # Delivered lines, and the one whose store has appeared.
    assert sorted(set(indexes)) == [2, 3, 7, 10, 40, 41]
    assert fact(own) == EXPECTED
