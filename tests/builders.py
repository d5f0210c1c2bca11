"""Small source tables built for tests: a handful of rows per table with
planted defects. All names, codes and ids are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from tillstar.sources.tables import RAW_SCHEMAS


def uid(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def store_body(code, locality, store_type, country, staff="10", opening="2001-01-02", **extra):
    fields = {
        "index": 1, "address": "1 Road", "longitude": "1.5", "lat": None, "store_code": code,
        "staff_numbers": staff, "opening_date": opening, "store_type": store_type, "latitude": "51.5",
        "country_code": country, "continent": "Europe", "locality": locality,
    }
    fields.update(extra)
    return json.dumps(fields)


def source_rows() -> dict[str, list[tuple]]:
    t0 = dt.datetime(2023, 3, 1, 9, 0, 0)
    users = [
        (1, "Anna", "Berg", "1990-01-02", "Co", "anna@mail.example", "1 Road", "Germany", "DE", "1", "2020-05-06", uid(1)),
        (2, "Ben", "Cole", "1991-01-02", "Co", "ben@mail.example", "2 Road", "United Kingdom", "GB", "2", "2019-05-06", uid(2).upper()),
        (3, "Cara", "Dunn", "1992-01-02", "Co", "cara@mail.example", "3 Road", "Germany", "DE", "3", "2018-05-06", uid(3)),
        # same id as 3 with another index: a conflicting key
        (4, "Cara", "DUNN", "1992-01-02", "Co", "cara@mail.example", "3 Road", "Germany", "DE", "3", "2018-07-06", uid(3)),
        (5, "Dan", "Eve", "1993-01-02", "Co", "dan@mail.example", "5 Road", "United States", "US", "5", "2017-05-06", "not-a-uuid"),
    ]
    cards = [
        ("card_number", "expiry_date", "card_provider", "date_payment_confirmed", 1),
        ("??1001", "09/26", "VISA 16 digit", "2015/11/25", 1),
        ("1002", "01/20", "Maestro", "2015-11-25", 1),
        ("1002", "01/20", "Maestro", "2015-11-25", 2),
    ]
    stores = [
        (0, 1, 200, t0, store_body("WEB-1W", "N/A", "Web Portal", "GB", address="N/A", longitude="N/A", lat="N/A")),
        (1, 1, 200, t0, store_body("AB-1", "Town", "Local", "DE", staff="3n9")),
        (2, 1, 200, t0, store_body("AB-2", "Town", "Outlet", "DE")),
        (3, 1, 429, t0, '{"message": "Too Many Requests"}'),
        (3, 2, 200, t0 + dt.timedelta(seconds=2), store_body("CD-3", "City", "Local", "GB")),
    ]
    products = [
        (1, "Lamp", "£10.00", "500g", "homeware", "0012345678905", "2018-10-22", uid(101), "Still_avaliable", "P1-1"),
        (2, "Kettle", "£2.50", "2kg", "homeware", "0012345678906", "2018-10-22", uid(102), "Removed", "P1-2"),
        (3, "Ball", "£1.00", "12 x 100g", "toys-and-games", "0012345678907", "2018-10-22", uid(103), "Still_avaliable", "P1-3"),
    ]
    date_events = [
        ("10:00:00", "1", "2020", "5", "Morning", uid(201)),
        ("11:00:00", "1", "2020", "5", "Morning", uid(202)),
        ("12:30:00", "2", "2020", "6", "Midday", uid(203)),
        ("09:00:00", "2", "2021", "6", "Morning", uid(204)),
        ("09:00:00", "2", "2021", "6", "Morning", uid(204)),  # exact repeat
        ("09:00:00", "10", "2021", "7", "Morning", uid(205)),
    ]

    def order(i, date, user, card, store, product, qty):
        return (i, date, None, None, user, card, store, product, None, qty)

    orders = [
        order(1, uid(201), uid(1), "1001", "WEB-1W", "P1-1", 2),      # 20.00
        order(2, uid(202), uid(2), "1002", "AB-1", "P1-2", 4),        # 10.00
        order(2, uid(202), uid(2), "1002", "AB-1", "P1-2", 4),        # repeated row counts twice
        order(3, uid(203).upper(), uid(1), "1001", "AB-2", "P1-3", 1),  # 1.00, upper-case key
        order(4, uid(204), uid(2), "1002", "CD-3", "P1-1", 1),        # 10.00
        order(5, uid(205), uid(1), "1001", "WEB-1W", "P1-3", 40000),  # quantity out of range: null value
        order(6, uid(201), uid(3), "1001", "AB-1", "P1-1", 1),        # conflicting user: orphan
        order(7, uid(201), uid(9), "1001", "AB-1", "P1-1", 1),        # unknown user: orphan
        order(8, None, uid(1), "1001", "AB-1", "P1-1", 1),            # null key
        order(9, uid(201), uid(1), "?1001", "AB-1", "P1-1", 1),       # malformed card: null key
    ]
    return {
        "legacy_users": users,
        "card_details": cards,
        "store_responses": stores,
        "product_catalog": products,
        "orders_table": orders,
        "date_events": date_events,
    }


def write_sources(spark, folder: str) -> str:
    for name, rows in source_rows().items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
