"""The six cleaning jobs that turn raw sources into staging tables.

Each ``clean_*`` function takes the raw DataFrame and returns a ``Cleaned``
pair of lazy DataFrames (kept rows, rejected rows with the rejecting step).
Steps run in the documented order; only ``clean_users`` shuffles (to remove
exact repeats, with a map-side combine so a heavily repeated row collapses
before the exchange).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import codes, dates, measures, text
from tillstar.operators.rows import (
    REJECT_COLUMN,
    ROW_COLUMN,
    Cleaned,
    any_null,
    checked_rows,
    drop_columns,
    first_failure,
    nothing_rejected,
    replace_sentinels,
)
from tillstar.sources.tables import STORE_BODY_SCHEMA

USER_COLUMNS = [
    "index", "first_name", "last_name", "date_of_birth", "company", "email_address", "address",
    "country", "country_code", "phone_number", "join_date", "user_uuid",
]

# The card providers accepted by the card load, exactly as printed on the PDF.
CARD_PROVIDERS = [
    "Diners Club / Carte Blanche", "American Express", "JCB 16 digit", "JCB 15 digit", "Maestro",
    "Mastercard", "Discover", "VISA 19 digit", "VISA 16 digit", "VISA 13 digit",
]

STORE_COLUMNS = [
    "store_number", "store_code", "address", "longitude", "lat", "latitude", "locality",
    "staff_numbers", "opening_date", "store_type", "country_code", "continent",
]

PRODUCT_COLUMNS = [
    "index", "product_name", "product_price", "weight", "category", "EAN", "date_added", "uuid",
    "removed", "product_code", "weight_in_kg",
]

ORDER_COLUMNS = ["index", "date_uuid", "user_uuid", "card_number", "store_code", "product_code", "product_quantity"]
ORDER_UNUSED_COLUMNS = ["column_1", "first_name", "last_name"]

DATE_COLUMNS = ["timestamp", "month", "year", "day", "time_period", "date_uuid", "complete_timestamp"]

# Whole-value corrections applied during cleaning.
COUNTRY_CODE_FIXES = {"GGB": "GB"}
CONTINENT_FIXES = {"eeEurope": "Europe", "eeAmerica": "America"}
AVAILABILITY_FIXES = {"Still_avaliable": "Still_available"}
AVAILABILITY_STATES = ["Still_available", "Removed"]

WEB_STORE_NUMBER = 0
WEB_STORE_PATCH = {"address": "online", "locality": "online", "longitude": "1", "lat": "1", "latitude": "1"}
JUNK_LAT_PATTERN = r"^[A-Za-z0-9]+\z"


def _remap(column: str, mapping: dict[str, str]):
    expr = F.col(column)
    for old, new in mapping.items():
        expr = F.when(F.col(column) == old, F.lit(new)).otherwise(expr)
    return expr


def clean_users(raw: DataFrame) -> Cleaned:
    """Legacy user table to the users staging table.

    In order: ``NULL`` text to null; drop rows with any null; drop exact
    repeats; ``GGB`` to ``GB``; keep two-capital country codes and
    letter/space/hyphen countries; normalise names to lower-case ASCII; parse
    both dates and drop rows where either fails.
    """
    raw_cols = list(USER_COLUMNS)
    sentinel_free = replace_sentinels(raw.select(*raw_cols))
    step1 = sentinel_free.withColumn(REJECT_COLUMN, F.when(any_null(raw_cols), F.lit("null_cell")))

    distinct = step1.filter(F.col(REJECT_COLUMN).isNull()).drop(REJECT_COLUMN).dropDuplicates()
    fixed = distinct.withColumns(
        {
            "country_code": _remap("country_code", COUNTRY_CODE_FIXES),
            "_dob": dates.parse_free_date(F.col("date_of_birth")),
            "_joined": dates.parse_free_date(F.col("join_date")),
        }
    )
    checked = fixed.withColumn(
        REJECT_COLUMN,
        first_failure(
            [
                ("country_code", F.col("country_code").rlike(text.COUNTRY_CODE_PATTERN)),
                ("country", F.col("country").rlike(text.PLACE_PATTERN)),
                ("date_of_birth", F.col("_dob").isNotNull()),
                ("join_date", F.col("_joined").isNotNull()),
            ]
        ),
    )
    later = checked_rows(
        checked,
        "load_legacy_users",
        raw_cols,
        [
            "index",
            text.normalize_name(F.col("first_name")).alias("first_name"),
            text.normalize_name(F.col("last_name")).alias("last_name"),
            F.col("_dob").alias("date_of_birth"),
            "company", "email_address", "address", "country", "country_code", "phone_number",
            F.col("_joined").alias("join_date"),
            "user_uuid",
        ],
    )
    # Rows with a missing cell are rejected before de-duplication; their
    # output columns stay null.
    typed_nulls = [
        F.lit(None).cast(f.dataType).alias(f.name)
        for f in later.checked.schema.fields
        if f.name not in (REJECT_COLUMN, ROW_COLUMN)
    ]
    early = step1.filter(F.col(REJECT_COLUMN).isNotNull()).select(
        *typed_nulls, F.col(REJECT_COLUMN), F.to_json(F.struct(*raw_cols)).alias(ROW_COLUMN)
    )
    return Cleaned(early.unionByName(later.checked), "load_legacy_users")


def clean_cards(raw: DataFrame) -> Cleaned:
    """Card rows cut from PDF pages to the cards staging table.

    Keep ``MM/YY`` expiries (this drops each page's header row); add the
    expiry month's first moment; strip ``?`` and keep all-digit numbers; parse
    the payment date; keep the known providers. Repeated rows stay.
    """
    raw_cols = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"]
    derived = raw.withColumns(
        {
            "_card": codes.clean_card_number(F.col("card_number")),
            "_paid": dates.parse_free_date(F.col("date_payment_confirmed")),
        }
    )
    checked = derived.withColumn(
        REJECT_COLUMN,
        first_failure(
            [
                ("expiry_date", dates.is_expiry_text(F.col("expiry_date"))),
                ("card_number", F.col("_card").isNotNull()),
                ("date_payment_confirmed", F.col("_paid").isNotNull()),
                ("card_provider", F.col("card_provider").isin(*CARD_PROVIDERS)),
            ]
        ),
    )
    return checked_rows(
        checked,
        "load_card_details",
        list(raw.columns),
        [
            F.col("_card").alias("card_number"),
            "expiry_date",
            "card_provider",
            F.col("_paid").alias("date_payment_confirmed"),
            dates.expiry_to_timestamp(F.col("expiry_date")).alias("datetime_expiry_date"),
        ],
    )


def latest_store_replies(responses: DataFrame) -> DataFrame:
    """Per store number, the body of its latest successful (HTTP 200) reply.

    A partial aggregate: each task keeps one candidate per store before the
    shuffle, so many repeated fetches of one store cost no more than one.
    """
    return (
        responses.filter(F.col("http_status") == 200)
        .groupBy("store_number")
        .agg(F.max_by("body", "received_at").alias("body"), F.max("received_at").alias("received_at"))
    )


def parse_store_bodies(replies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse reply bodies (JSON objects of text fields) with a declared schema."""
    parsed = replies.select("store_number", *keep, F.from_json("body", STORE_BODY_SCHEMA).alias("b"))
    fields = [F.col(f"b.{f.name}").alias(f.name) for f in STORE_BODY_SCHEMA.fields]
    return parsed.select("store_number", *keep, *fields)


def clean_stores(responses: DataFrame, with_received_at: bool = False) -> Cleaned:
    """Store API replies to the stores staging table.

    Take each store's latest 200 body; patch the web store (number 0) as
    online with coordinates 1; drop other stores whose ``lat`` is ``NULL`` or
    a bare alphanumeric token; keep digits of the staff count; fix continent
    prefixes; keep letter/space/hyphen localities other than ``NULL`` (web store exempt); parse
    the opening date and drop failures. ``with_received_at`` adds the time
    of each store's chosen reply.
    """
    return check_store_replies(latest_store_replies(responses), ("received_at",) if with_received_at else ())


def check_store_replies(replies: DataFrame, keep: tuple[str, ...] = ()) -> Cleaned:
    """Clean every one of the given replies on its own, as ``clean_stores`` does with a store's latest; ``keep`` passes through."""
    stores = parse_store_bodies(replies, keep)
    body_cols = [f.name for f in STORE_BODY_SCHEMA.fields]
    is_web = F.col("store_number") == WEB_STORE_NUMBER
    patched = stores.withColumns(
        {c: F.when(is_web, F.lit(v)).otherwise(F.col(c)) for c, v in WEB_STORE_PATCH.items()}
    )
    derived = patched.withColumns(
        {
            "_staff": codes.digits_to_int(F.col("staff_numbers")),
            "_continent": _remap("continent", CONTINENT_FIXES),
            "_opened": dates.parse_free_date(F.col("opening_date")),
        }
    )
    junk_lat = (F.col("lat") == "NULL") | F.col("lat").rlike(JUNK_LAT_PATTERN)
    checked = derived.withColumn(
        REJECT_COLUMN,
        first_failure(
            [
                ("lat", is_web | ~F.coalesce(junk_lat, F.lit(False))),
                ("locality", is_web | (F.col("locality").rlike(text.PLACE_PATTERN) & (F.col("locality") != "NULL"))),
                ("opening_date", F.col("_opened").isNotNull()),
            ]
        ),
    )
    return checked_rows(
        checked,
        "load_store_details",
        ["store_number", *body_cols],
        [
            "store_number", "store_code", "address", "longitude", "lat", "latitude", "locality",
            F.col("_staff").alias("staff_numbers"),
            F.col("_opened").alias("opening_date"),
            "store_type", "country_code",
            F.col("_continent").alias("continent"),
            *keep,
        ],
    )


def clean_products(raw: DataFrame) -> Cleaned:
    """Product CSV rows to the products staging table.

    ``NULL`` text is null; add ``weight_in_kg``; fix the ``Still_avaliable``
    typo and keep the two availability states; drop rows with any null
    (unparsed weights included); keep letter/hyphen categories; parse
    ``date_added`` and drop failures. Prices keep their pound sign here.
    """
    raw_cols = [c for c in PRODUCT_COLUMNS if c != "weight_in_kg"]
    base = replace_sentinels(raw.select(*raw_cols))
    derived = base.withColumns(
        {
            "weight_in_kg": measures.weight_to_kg(F.col("weight")),
            "_removed": _remap("removed", AVAILABILITY_FIXES),
            "_added": dates.parse_free_date(F.col("date_added")),
        }
    )
    checked = derived.withColumn(
        REJECT_COLUMN,
        first_failure(
            [
                ("removed", F.col("_removed").isin(*AVAILABILITY_STATES)),
                ("null_cell", ~any_null([*raw_cols, "weight_in_kg"])),
                ("category", F.col("category").rlike(text.CATEGORY_PATTERN)),
                ("date_added", F.col("_added").isNotNull()),
            ]
        ),
    )
    return checked_rows(
        checked,
        "load_products",
        raw_cols,
        [
            "index", "product_name", "product_price", "weight", "category", "EAN",
            F.col("_added").alias("date_added"),
            "uuid",
            F.col("_removed").alias("removed"),
            "product_code", "weight_in_kg",
        ],
    )


def clean_orders(raw: DataFrame) -> Cleaned:
    """Orders table to the fact staging table: drop the three unused columns
    (failing if one is absent); every row and value passes unchanged."""
    kept = drop_columns(raw, ORDER_UNUSED_COLUMNS).select(*ORDER_COLUMNS)
    return nothing_rejected(kept, "load_orders")


def clean_date_events(raw: DataFrame) -> Cleaned:
    """Sale-time records to the dates staging table.

    Keep four-digit years; add the zone-less ``complete_timestamp`` from year,
    month, day and ``H:M:S``; reject rows whose parts form no valid moment.
    Repeated rows stay.
    """
    raw_cols = ["timestamp", "month", "year", "day", "time_period", "date_uuid"]
    derived = raw.withColumn(
        "complete_timestamp",
        dates.assemble_timestamp(F.col("year"), F.col("month"), F.col("day"), F.col("timestamp")),
    )
    checked = derived.withColumn(
        REJECT_COLUMN,
        first_failure(
            [
                ("year", F.col("year").rlike(text.YEAR_PATTERN)),
                ("complete_timestamp", F.col("complete_timestamp").isNotNull()),
            ]
        ),
    )
    return checked_rows(checked, "load_date_events", raw_cols, DATE_COLUMNS)


CLEANERS = {
    "legacy_users": clean_users,
    "card_details": clean_cards,
    "store_responses": clean_stores,
    "product_catalog": clean_products,
    "orders_table": clean_orders,
    "date_events": clean_date_events,
}

# Staging table written by each load, keyed by source table.
STAGING_NAMES = {
    "legacy_users": "users",
    "card_details": "cards",
    "store_responses": "stores",
    "product_catalog": "products",
    "orders_table": "orders",
    "date_events": "dates",
}


def clean_all(sources: dict[str, DataFrame]) -> dict[str, Cleaned]:
    """Run every cleaning job over the matching raw source."""
    return {name: CLEANERS[name](df) for name, df in sources.items()}
