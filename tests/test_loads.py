import datetime as dt
import json

from pyspark.sql import functions as F

from builders import store_body
from tillstar.plans import loads
from tillstar.sources.tables import RAW_SCHEMAS

U1 = "00000000-0000-4000-8000-000000000001"
U2 = "00000000-0000-4000-8000-000000000002"


def user(index, first="Anna", last="Berg", dob="1990-01-02", country="Germany", code="DE", joined="2020-05-06", uuid=U1):
    # Made-up person for the test.
    return (index, first, last, dob, "Co", f"a{index}@mail.example", "1 Road", country, code, "0123", joined, uuid)


def test_clean_users_steps_and_accounting(spark):
    rows = [
        user(1, first="\tJürgen ", last="WEIß"),
        user(1, first="\tJürgen ", last="WEIß"),  # exact repeat
        user(2, code="GGB", country="United Kingdom", uuid=U2),
        user(3, code="NULL"),  # sentinel -> null -> dropped
        user(4, code="G1"),
        user(5, country="Deutschland 2"),
        user(6, dob="2003-02-30"),
        user(7, joined="October 1968"),
        user(8, first=None),
        user(9, first="NULL", last="NULL", dob="NULL"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["legacy_users"])
    cleaned = loads.clean_users(raw)
    kept = {r["index"]: r for r in cleaned.kept.collect()}
    assert sorted(kept) == [1, 2]
    assert kept[1]["first_name"] == "jurgen" and kept[1]["last_name"] == "weiss"
    assert kept[1]["date_of_birth"] == dt.date(1990, 1, 2)
    assert kept[2]["country_code"] == "GB"
    steps = sorted(r["step"] for r in cleaned.rejects.collect())
    assert steps == sorted(["null_cell", "null_cell", "null_cell", "country_code", "country", "date_of_birth", "join_date"])
    repeats = raw.count() - len(kept) - len(steps)
    assert repeats == 1
    assert cleaned.kept.columns == loads.USER_COLUMNS


def test_clean_cards(spark):
    rows = [
        ("card_number", "expiry_date", "card_provider", "date_payment_confirmed", 1),  # header row of a page
        ("??4000123", "09/26", "VISA 16 digit", "2015/11/25", 1),
        ("4000124", "13/25", "Maestro", "2015-11-25", 2),  # kept, null expiry timestamp
        ("4000124", "13/25", "Maestro", "2015-11-25", 2),  # repeats stay
        ("12 34", "01/30", "Maestro", "2015-11-25", 2),
        ("4000125", "01/30", "Maestro", "2015-02-30", 2),
        ("4000126", "01/30", "TOKEN12345", "2015-01-01", 3),
        (None, None, None, None, 3),
    ]
    cleaned = loads.clean_cards(spark.createDataFrame(rows, RAW_SCHEMAS["card_details"]))
    kept = cleaned.kept.orderBy("card_number").collect()
    assert [r.card_number for r in kept] == ["4000123", "4000124", "4000124"]
    assert kept[0].datetime_expiry_date == dt.datetime(2026, 9, 1)
    assert kept[1].datetime_expiry_date is None
    assert sorted(r.step for r in cleaned.rejects.collect()) == sorted(
        ["expiry_date", "expiry_date", "card_number", "date_payment_confirmed", "card_provider"]
    )
    assert "page" not in cleaned.kept.columns


def body(**fields):
    base = {
        "index": 1, "address": "1 Road", "longitude": "1.5", "lat": None, "store_code": "AB-12",
        "staff_numbers": "3n9", "opening_date": "2001-01-02", "store_type": "Local", "latitude": "51.5",
        "country_code": "GB", "continent": "eeEurope", "locality": "High Wycombe",
    }
    base.update(fields)
    return json.dumps(base)


def test_clean_stores(spark):
    t0 = dt.datetime(2023, 3, 1, 9, 0, 0)
    later = dt.datetime(2023, 3, 2, 9, 0, 0)
    rows = [
        (0, 1, 200, t0, body(address="N/A", locality="N/A", longitude="N/A", lat="N/A", store_code="WEB-1W", store_type="Web Portal")),
        (1, 1, 429, t0, '{"message": "Too Many Requests"}'),
        (1, 2, 200, t0 + dt.timedelta(seconds=2), body(store_code="OLD-1")),
        (1, 1, 200, later, body(store_code="NEW-1")),  # a later run wins
        (2, 1, 200, t0, body(lat="51")),
        (3, 1, 200, t0, body(lat="NULL")),
        (4, 1, 200, t0, body(lat="51.5", locality="Town 5")),
        (5, 1, 200, t0, body(opening_date="2001-02-30")),
        (6, 1, 404, t0, "not found"),
        (7, 1, 200, t0, body(staff_numbers=None, continent="eeAmerica")),
    ]
    cleaned = loads.clean_stores(spark.createDataFrame(rows, RAW_SCHEMAS["store_responses"]))
    kept = {r.store_number: r for r in cleaned.kept.collect()}
    assert sorted(kept) == [0, 1, 7]
    web = kept[0]
    assert (web.address, web.locality, web.longitude, web.lat, web.latitude) == ("online", "online", "1", "1", "1")
    assert kept[1].store_code == "NEW-1" and kept[1].staff_numbers == 39 and kept[1].continent == "Europe"
    assert kept[7].staff_numbers is None and kept[7].continent == "America"
    assert sorted(r.step for r in cleaned.rejects.collect()) == ["lat", "lat", "locality", "opening_date"]


def product(index, price="£9.99", weight="500g", category="toys-and-games", removed="Still_avaliable", added="2018-10-22"):
    return (index, f"Product {index}", price, weight, category, "0012345678905", added,
            "00000000-0000-4000-8000-00000000000a", removed, f"P1-{index}")


def test_clean_products(spark):
    rows = [
        product(1),
        product(2, weight="12x100g", removed="Removed"),
        product(3, weight="1.5 kg"),
        product(4, removed="Gone"),
        product(5, category="toys & games"),
        product(6, added="2018-02-30"),
        product(7, price="NULL"),
        product(8, weight="5lb"),
    ]
    cleaned = loads.clean_products(spark.createDataFrame(rows, RAW_SCHEMAS["product_catalog"]))
    kept = {r["index"]: r for r in cleaned.kept.collect()}
    assert sorted(kept) == [1, 2, 8]
    assert kept[1]["removed"] == "Still_available" and kept[1]["product_price"] == "£9.99"
    assert kept[2]["weight_in_kg"] == 1.2 and kept[8]["weight_in_kg"] == 0.0
    assert kept[1]["EAN"] == "0012345678905"
    steps = sorted(r.step for r in cleaned.rejects.collect())
    assert steps == sorted(["null_cell", "removed", "category", "date_added", "null_cell"])


def test_clean_orders_keeps_every_row_and_fails_on_missing_column(spark):
    schema = RAW_SCHEMAS["orders_table"]
    rows = [(1, " A ", None, None, "b", "c", "d", "e", None, 3), (1, " A ", None, None, "b", "c", "d", "e", None, 3)]
    raw = spark.createDataFrame(rows, schema)
    kept = loads.clean_orders(raw).kept
    assert kept.count() == 2 and kept.first().date_uuid == " A "
    assert kept.columns == loads.ORDER_COLUMNS
    try:
        loads.clean_orders(raw.drop("column_1"))
    except ValueError as err:
        assert "column_1" in str(err)
    else:
        raise AssertionError("a missing column must fail the load")


def test_clean_date_events(spark):
    rows = [
        ("22:00:06", "9", "2012", "1", "Late_Hours", "a"),
        ("22:00:06", "9", "2012", "1", "Late_Hours", "a"),
        ("10:00:00", "2", "2021", "30", "Morning", "b"),
        ("10:00:00", "2", "21", "3", "Morning", "c"),
        ("NULL", "NULL", "NULL", "NULL", "NULL", "NULL"),
    ]
    cleaned = loads.clean_date_events(spark.createDataFrame(rows, RAW_SCHEMAS["date_events"]))
    kept = cleaned.kept.collect()
    assert len(kept) == 2 and kept[0].complete_timestamp == dt.datetime(2012, 9, 1, 22, 0, 6)
    assert sorted(r.step for r in cleaned.rejects.collect()) == ["complete_timestamp", "year", "year"]


def test_row_accounting_law_on_odd_tables(spark, data_dir):
    from tillstar import jobs
    from tillstar.plans import audits

    report = {r.load_name: r for r in jobs.row_accounting(spark, f"{data_dir}/odd").collect()}
    assert set(report) == set(audits.LOAD_NAMES.values())
    for r in report.values():
        assert r.input_rows == r.kept_rows + r.rejected_rows + r.removed_repeats
        assert min(r.rejected_rows, r.removed_repeats) >= 0
    assert report["load_orders"].kept_rows == report["load_orders"].input_rows
    for name in ("load_card_details", "load_products", "load_date_events", "load_store_details"):
        assert report[name].removed_repeats == 0


def test_row_accounting_matches_the_loads(spark, data_dir):
    from tillstar import jobs

    folder = f"{data_dir}/sf0.001"
    report = {r.load_name: r for r in jobs.row_accounting(spark, folder).collect()}
    for name in report:
        assert report[name].kept_rows == getattr(jobs, name)(spark, folder).count()
    raw_users = spark.read.parquet(f"{folder}/legacy_users.parquet")
    assert report["load_legacy_users"].input_rows == raw_users.count()


def test_load_rejects_summary_adds_up(spark, data_dir):
    from tillstar import jobs

    folder = f"{data_dir}/odd"
    per_load = {}
    for r in jobs.load_rejects_summary(spark, folder).collect():
        per_load[r.load_name] = per_load.get(r.load_name, 0) + r.rows
    for r in jobs.row_accounting(spark, folder).collect():
        assert per_load.get(r.load_name, 0) == r.rejected_rows


def test_a_locality_that_is_the_text_null_drops_the_store(spark):
    t0 = dt.datetime(2023, 3, 1)
    replies = [(1, 1, 200, t0, store_body("AB-1", "NULL", "Local", "DE")), (2, 1, 200, t0, store_body("AB-2", "Town", "Local", "DE"))]
    cleaned = loads.clean_stores(spark.createDataFrame(replies, RAW_SCHEMAS["store_responses"]))
    assert [r.store_code for r in cleaned.kept.collect()] == ["AB-2"] and [r.step for r in cleaned.rejects.collect()] == ["locality"]
