"""DuckDB statements of what the jobs return, over the six source tables
registered as views under their own names.

They restate the cleaning, conforming, keying and reporting rules in plain
SQL with different mechanics from the Spark jobs (``strptime`` for dates,
``DECIMAL`` for money, ``IN`` subqueries for key checks), so the tests can
compare the two. Every statement is self-contained: a shared ``WITH`` block
of cleaning and star steps followed by the query's own ``SELECT``.
"""

from __future__ import annotations

from tillstar.functions.measures import UNIT_TO_KG
from tillstar.functions.text import _FOLD_FROM, _FOLD_TO, MULTI_LETTER_FOLDS
from tillstar.plans.loads import CARD_PROVIDERS

UUID_RE = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"

# Free-form date layouts as (whole-text shape, strptime format), in order.
DATE_FORMATS = [
    ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
    ("[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d"),
    ("[0-9]{4} [A-Za-z]+ [0-9]{1,2}", "%Y %B %d"),
    ("[0-9]{4} [A-Za-z]{3} [0-9]{1,2}", "%Y %b %d"),
    ("[A-Za-z]+ [0-9]{4} [0-9]{1,2}", "%B %Y %d"),
    ("[A-Za-z]{3} [0-9]{4} [0-9]{1,2}", "%b %Y %d"),
    ("[0-9]{1,2} [A-Za-z]+ [0-9]{4}", "%d %B %Y"),
    ("[0-9]{1,2} [A-Za-z]{3} [0-9]{4}", "%d %b %Y"),
    ("[A-Za-z]+ [0-9]{1,2}, [0-9]{4}", "%B %d, %Y"),
    ("[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}", "%b %d, %Y"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
    ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
    ("[0-9]{8}", "%Y%m%d"),
    ("[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", "%Y-%m-%d %H:%M:%S"),
]


def sql_date(x: str) -> str:
    cases = [
        f"CASE WHEN regexp_full_match({x}, '{shape}') THEN CAST(try_strptime({x}, '{fmt}') AS DATE) END"
        for shape, fmt in DATE_FORMATS
    ]
    return "coalesce(" + ", ".join(cases) + ")"


def sql_weight(x: str) -> str:
    def factor(unit: str) -> str:
        whens = " ".join(f"WHEN '{u}' THEN CAST({f!r} AS DOUBLE)" for u, f in UNIT_TO_KG.items())
        return f"(CASE lower({unit}) {whens} ELSE CAST(0 AS DOUBLE) END)"

    pack = "^([0-9]+) *x *([0-9]+)([A-Za-z]+)$"
    simple = r"^([0-9]+\.?[0-9]*|\.[0-9]+)([A-Za-z]+)"
    return (
        f"CASE WHEN regexp_matches({x}, '{pack}') THEN "
        f"(CAST(regexp_extract({x}, '{pack}', 1) AS DOUBLE) * CAST(regexp_extract({x}, '{pack}', 2) AS DOUBLE)) "
        f"* {factor(f"regexp_extract({x}, '{pack}', 3)")} "
        f"WHEN regexp_matches({x}, '{simple}') THEN CAST(regexp_extract({x}, '{simple}', 1) AS DOUBLE) "
        f"* {factor(f"regexp_extract({x}, '{simple}', 2)")} END"
    )


def sql_weight_class(kg: str) -> str:
    return (
        f"CASE WHEN {kg} IS NULL THEN 'Unknown' WHEN {kg} >= 140 THEN 'Truck_Required' "
        f"WHEN {kg} >= 40 THEN 'Heavy' WHEN {kg} >= 2 THEN 'Mid_Sized' ELSE 'Light' END"
    )


def sql_name(x: str) -> str:
    expr = f"regexp_replace(lower({x}), '^\\s+|\\s+$', '', 'g')"
    for letter, replacement in MULTI_LETTER_FOLDS.items():
        expr = f"replace({expr}, '{letter}', '{replacement}')"
    return f"translate({expr}, '{_FOLD_FROM}', '{_FOLD_TO}')"


def sql_uuid(x: str) -> str:
    return f"CASE WHEN regexp_full_match(lower(trim({x}, ' ')), '{UUID_RE}') THEN lower(trim({x}, ' ')) END"


def sql_store_code(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[A-Za-z0-9]+-[A-Za-z0-9]+') THEN {x} END"


def sql_product_code(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[A-Za-z0-9]{{2}}-[A-Za-z0-9]+') THEN {x} END"


def sql_digits(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]+') THEN {x} END"


def sql_price(x: str) -> str:
    stripped = f"(CASE WHEN starts_with({x}, '£') THEN replace({x}, '£', '') ELSE {x} END)"
    return f"CASE WHEN regexp_full_match({stripped}, '-?[0-9]*\\.?[0-9]+') THEN CAST({stripped} AS DOUBLE) END"


def sql_smallint(x: str) -> str:
    return f"CASE WHEN {x} BETWEEN -32768 AND 32767 THEN CAST({x} AS SMALLINT) END"


def _nullif_all(cols: list[str]) -> str:
    return ", ".join(f"NULLIF({c}, 'NULL') AS {c}" for c in cols)


_USER_TEXT = [
    "first_name", "last_name", "date_of_birth", "company", "email_address", "address", "country",
    "country_code", "phone_number", "join_date", "user_uuid",
]
_PRODUCT_TEXT = ["product_name", "product_price", "weight", "category", "EAN", "date_added", "uuid", "removed", "product_code"]
_STORE_FIELDS = [
    "address", "longitude", "lat", "store_code", "staff_numbers", "opening_date", "store_type", "latitude",
    "country_code", "continent", "locality",
]
_PROVIDERS = ", ".join(f"'{p}'" for p in CARD_PROVIDERS)


def _not_null(cols: list[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


LOADS = f"""
u0 AS (SELECT "index", {_nullif_all(_USER_TEXT)} FROM legacy_users),
u1 AS (SELECT DISTINCT * FROM u0 WHERE {_not_null(['"index"', *_USER_TEXT])}),
u2 AS (SELECT * REPLACE (CASE WHEN country_code = 'GGB' THEN 'GB' ELSE country_code END AS country_code) FROM u1),
load_users AS (
  SELECT "index", {sql_name('first_name')} AS first_name, {sql_name('last_name')} AS last_name,
         {sql_date('date_of_birth')} AS date_of_birth, company, email_address, address, country, country_code,
         phone_number, {sql_date('join_date')} AS join_date, user_uuid
  FROM u2
  WHERE regexp_full_match(country_code, '[A-Z]{{2}}') AND regexp_full_match(country, '[A-Za-z -]+')
    AND {sql_date('date_of_birth')} IS NOT NULL AND {sql_date('join_date')} IS NOT NULL),
load_cards AS (
  SELECT replace(card_number, '?', '') AS card_number, expiry_date, card_provider,
         {sql_date('date_payment_confirmed')} AS date_payment_confirmed,
         try(make_timestamp(CASE WHEN CAST(substr(expiry_date, 4, 2) AS INT) >= 69 THEN 1900 ELSE 2000 END
                            + CAST(substr(expiry_date, 4, 2) AS INT), CAST(substr(expiry_date, 1, 2) AS INT), 1, 0, 0, 0))
           AS datetime_expiry_date
  FROM card_details
  WHERE regexp_full_match(expiry_date, '[0-9]{{2}}/[0-9]{{2}}')
    AND regexp_full_match(replace(card_number, '?', ''), '[0-9]+')
    AND {sql_date('date_payment_confirmed')} IS NOT NULL
    AND card_provider IN ({_PROVIDERS})),
latest_replies AS (
  SELECT store_number, arg_max(body, received_at) AS body, max(received_at) AS received_at
  FROM store_responses WHERE http_status = 200 GROUP BY store_number),
replies AS (
  SELECT store_number, received_at, {", ".join(f"json_extract_string(body, '$.{f}') AS {f}" for f in _STORE_FIELDS)}
  FROM latest_replies),
patched AS (
  SELECT * REPLACE (
    CASE WHEN store_number = 0 THEN 'online' ELSE address END AS address,
    CASE WHEN store_number = 0 THEN 'online' ELSE locality END AS locality,
    CASE WHEN store_number = 0 THEN '1' ELSE longitude END AS longitude,
    CASE WHEN store_number = 0 THEN '1' ELSE lat END AS lat,
    CASE WHEN store_number = 0 THEN '1' ELSE latitude END AS latitude)
  FROM replies),
load_stores_timed AS (
  SELECT store_number, store_code, address, longitude, lat, latitude, locality,
         CASE WHEN staff_numbers IS NULL THEN NULL
              WHEN regexp_replace(staff_numbers, '[^0-9]', '', 'g') = '' THEN 0
              ELSE CAST(regexp_replace(staff_numbers, '[^0-9]', '', 'g') AS BIGINT) END AS staff_numbers,
         {sql_date('opening_date')} AS opening_date, store_type, country_code,
         CASE continent WHEN 'eeEurope' THEN 'Europe' WHEN 'eeAmerica' THEN 'America' ELSE continent END AS continent,
         received_at
  FROM patched
  WHERE (store_number = 0 OR NOT coalesce(lat = 'NULL' OR regexp_full_match(lat, '[A-Za-z0-9]+'), false))
    AND (store_number = 0 OR (regexp_full_match(locality, '[A-Za-z -]+') AND locality <> 'NULL'))
    AND {sql_date('opening_date')} IS NOT NULL),
load_stores AS (SELECT * EXCLUDE (received_at) FROM load_stores_timed),
p0 AS (SELECT "index", {_nullif_all(_PRODUCT_TEXT)} FROM product_catalog),
p1 AS (SELECT * REPLACE (CASE WHEN removed = 'Still_avaliable' THEN 'Still_available' ELSE removed END AS removed),
              {sql_weight('weight')} AS weight_in_kg FROM p0),
load_products AS (
  SELECT "index", product_name, product_price, weight, category, EAN, {sql_date('date_added')} AS date_added,
         uuid, removed, product_code, weight_in_kg
  FROM p1
  WHERE removed IN ('Still_available', 'Removed') AND {_not_null(['"index"', *_PRODUCT_TEXT, 'weight_in_kg'])}
    AND regexp_full_match(category, '[A-Za-z-]+') AND {sql_date('date_added')} IS NOT NULL),
load_orders AS (
  SELECT "index", date_uuid, user_uuid, card_number, store_code, product_code, product_quantity FROM orders_table),
load_dates AS (
  SELECT timestamp, month, year, day, time_period, date_uuid,
         CASE WHEN regexp_full_match(month, '[0-9]+') AND regexp_full_match(day, '[0-9]+')
                   AND regexp_full_match(timestamp, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
              THEN try(make_timestamp(CAST(year AS BIGINT), CAST(month AS BIGINT), CAST(day AS BIGINT),
                                      CAST(split_part(timestamp, ':', 1) AS BIGINT),
                                      CAST(split_part(timestamp, ':', 2) AS BIGINT),
                                      CAST(split_part(timestamp, ':', 3) AS DOUBLE))) END AS complete_timestamp
  FROM date_events
  WHERE regexp_full_match(year, '[0-9]{{4}}')),
load_dates_kept AS (SELECT * FROM load_dates WHERE complete_timestamp IS NOT NULL)
"""

STAR = f"""
c_users AS (SELECT * REPLACE ({sql_uuid('user_uuid')} AS user_uuid) FROM load_users),
c_cards AS (SELECT * REPLACE ({sql_digits('card_number')} AS card_number) FROM load_cards),
c_stores AS (SELECT * REPLACE ({sql_store_code('store_code')} AS store_code, {sql_smallint('staff_numbers')} AS staff_numbers) FROM load_stores),
c_products AS (
  SELECT * REPLACE ({sql_price('product_price')} AS product_price, {sql_digits('EAN')} AS EAN,
                    {sql_uuid('uuid')} AS uuid, {sql_product_code('product_code')} AS product_code),
         {sql_weight_class('weight_in_kg')} AS weight_category,
         CASE removed WHEN 'Removed' THEN true WHEN 'Still_available' THEN false END AS is_removed
  FROM load_products),
c_dates AS (SELECT * REPLACE ({sql_uuid('date_uuid')} AS date_uuid) FROM load_dates_kept),
k_users AS (SELECT DISTINCT * FROM c_users WHERE user_uuid IS NOT NULL),
k_cards AS (SELECT DISTINCT * FROM c_cards WHERE card_number IS NOT NULL),
k_stores AS (SELECT DISTINCT * FROM c_stores WHERE store_code IS NOT NULL),
k_products AS (SELECT DISTINCT * FROM c_products WHERE product_code IS NOT NULL),
k_dates AS (SELECT DISTINCT * FROM c_dates WHERE date_uuid IS NOT NULL),
dim_users AS (SELECT * FROM k_users WHERE user_uuid IN (SELECT user_uuid FROM k_users GROUP BY 1 HAVING count(*) = 1)),
dim_card_details AS (SELECT * FROM k_cards WHERE card_number IN (SELECT card_number FROM k_cards GROUP BY 1 HAVING count(*) = 1)),
dim_store_details AS (SELECT * FROM k_stores WHERE store_code IN (SELECT store_code FROM k_stores GROUP BY 1 HAVING count(*) = 1)),
dim_products AS (SELECT * FROM k_products WHERE product_code IN (SELECT product_code FROM k_products GROUP BY 1 HAVING count(*) = 1)),
dim_date_times AS (SELECT * FROM k_dates WHERE date_uuid IN (SELECT date_uuid FROM k_dates GROUP BY 1 HAVING count(*) = 1)),
c_orders AS (
  SELECT "index", {sql_uuid('date_uuid')} AS date_uuid, {sql_uuid('user_uuid')} AS user_uuid,
         {sql_digits('card_number')} AS card_number, {sql_store_code('store_code')} AS store_code,
         {sql_product_code('product_code')} AS product_code, {sql_smallint('product_quantity')} AS product_quantity
  FROM load_orders),
fact AS (
  SELECT * FROM c_orders
  WHERE date_uuid IN (SELECT date_uuid FROM dim_date_times) AND user_uuid IN (SELECT user_uuid FROM dim_users)
    AND card_number IN (SELECT card_number FROM dim_card_details)
    AND store_code IN (SELECT store_code FROM dim_store_details)
    AND product_code IN (SELECT product_code FROM dim_products)),
lines AS (
  SELECT f.*, CAST(f.product_quantity AS DECIMAL(18, 0)) * CAST(p.product_price AS DECIMAL(18, 2)) AS line_value,
         p.category, p.weight_in_kg, p.weight_category, p.is_removed,
         d.month AS date_month, d.year AS date_year, d.time_period, d.complete_timestamp,
         s.store_type, s.country_code AS store_country, s.locality,
         u.country_code AS user_country, u.join_date, c.card_provider, c.datetime_expiry_date
  FROM fact f
  JOIN dim_products p USING (product_code) JOIN dim_date_times d USING (date_uuid)
  JOIN dim_store_details s USING (store_code) JOIN dim_users u USING (user_uuid)
  JOIN dim_card_details c USING (card_number))
"""

WITH_LOADS = "WITH " + LOADS.strip() + "\n"
WITH_STAR = "WITH " + LOADS.strip() + ",\n" + STAR.strip() + "\n"

SALES = "CAST(sum(line_value) AS DOUBLE)"

LOAD_LEGACY_USERS_SQL = WITH_LOADS + "SELECT * FROM load_users"
LOAD_CARD_DETAILS_SQL = WITH_LOADS + "SELECT * FROM load_cards"
LOAD_STORE_DETAILS_SQL = WITH_LOADS + "SELECT * FROM load_stores"
LOAD_PRODUCTS_SQL = WITH_LOADS + "SELECT * FROM load_products"
LOAD_ORDERS_SQL = WITH_LOADS + "SELECT * FROM load_orders"
LOAD_DATE_EVENTS_SQL = WITH_LOADS + "SELECT * FROM load_dates_kept"

PARSE_DATES_SQL = f"""
WITH texts AS (
  SELECT date_of_birth AS raw FROM legacy_users UNION SELECT join_date FROM legacy_users
  UNION SELECT date_payment_confirmed FROM card_details UNION SELECT date_added FROM product_catalog
  UNION SELECT json_extract_string(body, '$.opening_date') FROM store_responses WHERE http_status = 200)
SELECT raw, {sql_date('raw')} AS parsed FROM texts WHERE raw IS NOT NULL
"""

PRODUCT_WEIGHTS_SQL = f"""
SELECT weight, {sql_weight('weight')} AS weight_in_kg, {sql_weight_class(sql_weight('weight'))} AS weight_category
FROM (SELECT DISTINCT weight FROM product_catalog WHERE weight IS NOT NULL)
"""

NORMALIZE_USER_NAMES_SQL = f"""
WITH names AS (SELECT first_name AS raw FROM legacy_users UNION SELECT last_name FROM legacy_users)
SELECT raw, {sql_name('raw')} AS normalized,
       CASE WHEN regexp_full_match({sql_name('raw')}, '[A-Za-z ._''-]+') THEN {sql_name('raw')} END AS conformed
FROM names WHERE raw IS NOT NULL AND raw <> 'NULL'
"""

CARD_EXPIRY_DATES_SQL = """
SELECT expiry_date,
       try(make_timestamp(CASE WHEN CAST(substr(expiry_date, 4, 2) AS INT) >= 69 THEN 1900 ELSE 2000 END
                          + CAST(substr(expiry_date, 4, 2) AS INT), CAST(substr(expiry_date, 1, 2) AS INT), 1, 0, 0, 0))
         AS datetime_expiry_date
FROM (SELECT DISTINCT expiry_date FROM card_details WHERE regexp_full_match(expiry_date, '[0-9]{2}/[0-9]{2}'))
"""

CLEAN_CARD_NUMBERS_SQL = """
SELECT card_number,
       CASE WHEN regexp_full_match(replace(card_number, '?', ''), '[0-9]+') THEN replace(card_number, '?', '') END AS cleaned
FROM (SELECT DISTINCT card_number FROM card_details WHERE card_number IS NOT NULL)
"""

STAFF_DIGITS_SQL = WITH_LOADS + """
SELECT store_number, staff_numbers AS raw,
       CASE WHEN staff_numbers IS NULL THEN NULL
            WHEN regexp_replace(staff_numbers, '[^0-9]', '', 'g') = '' THEN 0
            ELSE CAST(regexp_replace(staff_numbers, '[^0-9]', '', 'g') AS BIGINT) END AS staff_numbers
FROM replies
"""

PRODUCT_PRICES_SQL = f"""
SELECT product_price, {sql_price('product_price')} AS price
FROM (SELECT DISTINCT product_price FROM product_catalog WHERE product_price IS NOT NULL)
"""

CANONICAL_UUIDS_SQL = f"""
WITH texts AS (
  SELECT user_uuid AS raw FROM legacy_users UNION SELECT date_uuid FROM orders_table
  UNION SELECT user_uuid FROM orders_table UNION SELECT uuid FROM product_catalog UNION SELECT date_uuid FROM date_events)
SELECT raw, {sql_uuid('raw')} AS canonical FROM texts WHERE raw IS NOT NULL
"""

CODE_SHAPES_SQL = """
WITH store_codes AS (
  SELECT store_code AS value FROM orders_table
  UNION SELECT json_extract_string(body, '$.store_code') FROM store_responses WHERE http_status = 200),
product_codes AS (SELECT product_code AS value FROM orders_table UNION SELECT product_code FROM product_catalog)
SELECT 'store_code' AS column_name, value, regexp_full_match(value, '[A-Za-z0-9]+-[A-Za-z0-9]+') AS valid
FROM store_codes WHERE value IS NOT NULL
UNION ALL
SELECT 'product_code', value, regexp_full_match(value, '[A-Za-z0-9]{2}-[A-Za-z0-9]+') FROM product_codes WHERE value IS NOT NULL
UNION ALL
SELECT 'card_number', value, regexp_full_match(value, '[0-9]+')
FROM (SELECT DISTINCT card_number AS value FROM orders_table WHERE card_number IS NOT NULL)
UNION ALL
SELECT 'EAN', value, regexp_full_match(value, '[0-9]+')
FROM (SELECT DISTINCT EAN AS value FROM product_catalog WHERE EAN IS NOT NULL)
"""

SOURCE_INVENTORY_SQL = """
SELECT 'legacy_users' AS table_name, count(*) AS row_count, 12 AS column_count FROM legacy_users
UNION ALL SELECT 'card_details', count(*), 5 FROM card_details
UNION ALL SELECT 'store_responses', count(*), 5 FROM store_responses
UNION ALL SELECT 'product_catalog', count(*), 10 FROM product_catalog
UNION ALL SELECT 'orders_table', count(*), 10 FROM orders_table
UNION ALL SELECT 'date_events', count(*), 6 FROM date_events
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated FROM (
  SELECT 'legacy_users' AS table_name, (SELECT count(*) FROM legacy_users) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM legacy_users)) AS distinct_rows
  UNION ALL SELECT 'card_details', (SELECT count(*) FROM card_details), (SELECT count(*) FROM (SELECT DISTINCT * FROM card_details))
  UNION ALL SELECT 'store_responses', (SELECT count(*) FROM store_responses), (SELECT count(*) FROM (SELECT DISTINCT * FROM store_responses))
  UNION ALL SELECT 'product_catalog', (SELECT count(*) FROM product_catalog), (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog))
  UNION ALL SELECT 'orders_table', (SELECT count(*) FROM orders_table), (SELECT count(*) FROM (SELECT DISTINCT * FROM orders_table))
  UNION ALL SELECT 'date_events', (SELECT count(*) FROM date_events), (SELECT count(*) FROM (SELECT DISTINCT * FROM date_events)))
"""

STORE_FETCH_OUTCOMES_SQL = """
SELECT store_number, count(*) AS requests, arg_max(http_status, received_at) AS last_status,
       bool_or(http_status = 200) AS succeeded, min(CASE WHEN http_status = 200 THEN received_at END) AS first_success_at,
       CASE WHEN bool_or(http_status = 200) THEN NULL
            WHEN arg_max(http_status, received_at) = 429 THEN 'rate_limited'
            WHEN arg_max(http_status, received_at) = 404 THEN 'not_found'
            ELSE 'http_' || CAST(arg_max(http_status, received_at) AS VARCHAR) END AS error
FROM store_responses GROUP BY store_number
"""

CONFORM_STAR_SQL = WITH_STAR + """
SELECT date_uuid, user_uuid, card_number, store_code, product_code, product_quantity FROM fact
"""

STORES_PER_COUNTRY_SQL = WITH_STAR + """
SELECT country_code, count(store_code) AS total_stores FROM dim_store_details GROUP BY country_code
"""

STORES_PER_LOCALITY_SQL = WITH_STAR + """
SELECT locality, count(store_code) AS total_stores FROM dim_store_details GROUP BY locality
ORDER BY total_stores DESC, locality
"""

MONTHS_BY_SALES_SQL = WITH_STAR + f"""
SELECT date_month AS month, {SALES} AS total_sales FROM lines GROUP BY date_month
ORDER BY total_sales DESC NULLS FIRST, month
"""

SALES_PER_MONTH_SQL = WITH_STAR + f"""
SELECT date_month AS month, {SALES} AS total_sales FROM lines GROUP BY date_month ORDER BY month NULLS LAST
"""

ONLINE_VS_OFFLINE_SQL = WITH_STAR + """
SELECT CASE WHEN locality = 'online' THEN 'web' ELSE 'Offline' END AS locality_group,
       CAST(sum(product_quantity) AS BIGINT) AS product_quantity_count, count(date_uuid) AS number_of_sales
FROM lines GROUP BY 1
"""

STORE_TYPE_SHARE_SQL = WITH_STAR + """
, per_type AS (SELECT store_type, sum(line_value) AS total FROM lines GROUP BY store_type)
SELECT store_type, CAST(total AS DOUBLE) AS total_sales,
       CASE WHEN (SELECT sum(total) FROM per_type) <> 0
            THEN CAST(total AS DOUBLE) / CAST((SELECT sum(total) FROM per_type) AS DOUBLE) * 100 END AS percentage_total
FROM per_type
"""

SALES_BY_YEAR_MONTH_SQL = WITH_STAR + f"""
SELECT date_year AS year, date_month AS month, {SALES} AS total_sales FROM lines GROUP BY 1, 2
ORDER BY total_sales DESC NULLS FIRST, year, month
"""

STAFF_PER_COUNTRY_SQL = WITH_STAR + """
SELECT country_code, CAST(sum(staff_numbers) AS BIGINT) AS total_staff FROM dim_store_details GROUP BY country_code
"""

STORE_TYPE_SALES_IN_COUNTRY_SQL = WITH_STAR + f"""
SELECT store_country AS country_code, store_type, {SALES} AS total_sales FROM lines
WHERE store_country = 'DE' GROUP BY 1, 2
"""

SALES_SPEED_SQL = WITH_STAR + """
, per_year AS (
  SELECT year(complete_timestamp) AS year,
         CASE WHEN count(*) > 1 THEN (epoch(max(complete_timestamp)) - epoch(min(complete_timestamp))) / (count(*) - 1) END AS mean
  FROM dim_date_times GROUP BY 1)
SELECT CAST(year AS INT) AS year,
       CASE WHEN mean IS NOT NULL THEN
         printf('%02d hours, %02d minutes, %02d seconds', CAST(floor(mean / 3600) AS BIGINT),
                CAST(floor((floor(mean) % 3600) / 60) AS BIGINT), CAST(floor(mean) % 60 AS BIGINT)) END AS actual_time_taken
FROM per_year ORDER BY mean DESC NULLS FIRST, year
"""

SALES_BY_COUNTRY_MONTH_SQL = WITH_STAR + f"""
SELECT store_country AS country_code, CAST(year(complete_timestamp) AS INT) AS year,
       CAST(month(complete_timestamp) AS INT) AS month, count(*) AS lines, {SALES} AS total_sales
FROM lines GROUP BY 1, 2, 3
"""

STORE_SALES_SUMMARY_SQL = WITH_STAR + """
, per_store AS (SELECT store_code, count(*) AS lines, CAST(sum(product_quantity) AS BIGINT) AS units,
                       CAST(sum(line_value) AS DOUBLE) AS total_sales FROM lines GROUP BY store_code)
SELECT s.store_code, s.store_type, s.country_code, coalesce(p.lines, 0) AS lines, coalesce(p.units, 0) AS units, p.total_sales
FROM dim_store_details s LEFT JOIN per_store p USING (store_code)
"""

CUSTOMER_SPEND_SQL = WITH_STAR + f"""
SELECT user_uuid, count(*) AS lines, CAST(coalesce(sum(product_quantity), 0) AS BIGINT) AS units, {SALES} AS total_sales,
       min(complete_timestamp) AS first_sale, max(complete_timestamp) AS last_sale
FROM lines GROUP BY user_uuid
"""

SALES_BY_TIME_PERIOD_SQL = WITH_STAR + f"""
SELECT time_period, count(*) AS lines, {SALES} AS total_sales FROM lines GROUP BY time_period
"""

SALES_BY_CARD_PROVIDER_SQL = WITH_STAR + f"""
SELECT card_provider, count(*) AS lines, count(DISTINCT card_number) AS cards, {SALES} AS total_sales
FROM lines GROUP BY card_provider
"""

SALES_BY_CUSTOMER_COUNTRY_SQL = WITH_STAR + f"""
SELECT user_country AS country_code, count(DISTINCT user_uuid) AS customers, count(*) AS lines, {SALES} AS total_sales
FROM lines GROUP BY 1
"""

DAILY_SALES_SQL = WITH_STAR + f"""
SELECT CAST(complete_timestamp AS DATE) AS sale_date, count(*) AS lines,
       CAST(coalesce(sum(product_quantity), 0) AS BIGINT) AS units, {SALES} AS total_sales
FROM lines GROUP BY 1
"""

WEIGHT_CATEGORY_SALES_SQL = WITH_STAR + f"""
SELECT weight_category, CAST(coalesce(sum(product_quantity), 0) AS BIGINT) AS units, {SALES} AS total_sales,
       sum(product_quantity * weight_in_kg) AS total_kg
FROM lines GROUP BY weight_category
"""

REMOVED_PRODUCT_SALES_SQL = WITH_STAR + f"""
SELECT CAST(year(complete_timestamp) AS INT) AS year, is_removed, count(*) AS lines, {SALES} AS total_sales
FROM lines GROUP BY 1, 2
"""

CATEGORY_SALES_BY_YEAR_SQL = WITH_STAR + f"""
SELECT category, CAST(year(complete_timestamp) AS INT) AS year, CAST(coalesce(sum(product_quantity), 0) AS BIGINT) AS units,
       count(*) AS lines, {SALES} AS total_sales
FROM lines GROUP BY 1, 2
"""

FIRST_PURCHASE_COHORTS_SQL = WITH_STAR + """
, firsts AS (SELECT user_uuid, min(complete_timestamp) AS first_sale FROM lines GROUP BY user_uuid)
SELECT CAST(year(u.join_date) AS INT) AS join_year, CAST(year(f.first_sale) AS INT) AS first_purchase_year, count(*) AS customers
FROM dim_users u LEFT JOIN firsts f USING (user_uuid) GROUP BY 1, 2
"""

COUNTRY_STORE_TYPE_SHARE_SQL = WITH_STAR + """
, per AS (SELECT store_country AS country_code, store_type, sum(line_value) AS total FROM lines GROUP BY 1, 2)
SELECT country_code, store_type, CAST(total AS DOUBLE) AS total_sales,
       CASE WHEN sum(total) OVER (PARTITION BY country_code) <> 0
            THEN CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY country_code) AS DOUBLE) * 100 END AS share_of_country
FROM per
"""

SALES_CHANNEL_BY_YEAR_SQL = WITH_STAR + f"""
SELECT CAST(year(complete_timestamp) AS INT) AS year, CASE WHEN locality = 'online' THEN 'web' ELSE 'Offline' END AS locality_group,
       CAST(coalesce(sum(product_quantity), 0) AS BIGINT) AS units, count(*) AS lines, {SALES} AS total_sales
FROM lines GROUP BY 1, 2
"""

STAFF_PER_STORE_TYPE_SQL = WITH_STAR + """
SELECT country_code, store_type, count(store_code) AS stores, CAST(sum(staff_numbers) AS BIGINT) AS total_staff
FROM dim_store_details GROUP BY 1, 2
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = WITH_STAR + """
SELECT CAST(year(complete_timestamp) AS INT) AS year, CAST(month(complete_timestamp) AS INT) AS month,
       count(DISTINCT user_uuid) AS customers, count(*) AS lines
FROM lines GROUP BY 1, 2
"""

NEW_CUSTOMERS_BY_JOIN_MONTH_SQL = WITH_STAR + """
SELECT CAST(year(join_date) AS INT) AS year, CAST(month(join_date) AS INT) AS month, count(*) AS new_customers
FROM dim_users GROUP BY 1, 2
"""

EXPIRED_CARD_SALES_SQL = WITH_STAR + """
SELECT card_provider, count(*) AS lines,
       count(*) FILTER (WHERE datetime_expiry_date IS NOT NULL
                        AND complete_timestamp >= datetime_expiry_date + INTERVAL 1 MONTH) AS expired_lines,
       count(*) FILTER (WHERE datetime_expiry_date IS NULL) AS unknown_expiry
FROM lines GROUP BY card_provider
"""

BASKET_SIZE_DISTRIBUTION_SQL = WITH_STAR + """
SELECT product_quantity, count(*) AS lines, count(*) * 100.0 / (SELECT count(*) FROM fact) AS share
FROM fact GROUP BY product_quantity
"""

_MONTHLY = """
, monthly AS (SELECT CAST(year(complete_timestamp) AS INT) AS year, CAST(month(complete_timestamp) AS INT) AS month,
                     sum(line_value) AS total FROM lines GROUP BY 1, 2)
"""

YEAR_OVER_YEAR_MONTH_SALES_SQL = WITH_STAR + _MONTHLY + """
SELECT m.year, m.month, CAST(m.total AS DOUBLE) AS total_sales, CAST(p.total AS DOUBLE) AS prior_year_sales,
       CASE WHEN p.total <> 0 THEN CAST(m.total - p.total AS DOUBLE) / CAST(p.total AS DOUBLE) * 100 END AS change_pct
FROM monthly m LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month
"""

RUNNING_SALES_BY_YEAR_SQL = WITH_STAR + _MONTHLY + """
SELECT year, month, CAST(total AS DOUBLE) AS total_sales,
       CAST(sum(coalesce(total, 0)) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS year_to_date
FROM monthly
"""

SALE_GAPS_SQL = WITH_STAR + """
SELECT date_uuid, complete_timestamp, CAST(year(complete_timestamp) AS INT) AS year,
       CAST(epoch(lead(complete_timestamp) OVER w) - epoch(complete_timestamp) AS BIGINT) AS gap_seconds
FROM dim_date_times
WINDOW w AS (PARTITION BY year(complete_timestamp) ORDER BY complete_timestamp, date_uuid)
"""

STORE_SALES_CADENCE_SQL = WITH_STAR + """
, sales AS (SELECT DISTINCT store_code, date_uuid, complete_timestamp FROM lines)
SELECT store_code, CAST(year(complete_timestamp) AS INT) AS year, count(*) AS sales,
       CASE WHEN count(*) > 1 THEN (epoch(max(complete_timestamp)) - epoch(min(complete_timestamp))) / (count(*) - 1) END
         AS mean_gap_seconds
FROM sales GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = WITH_STAR + """
, per AS (SELECT category, product_code, sum(line_value) AS total FROM lines GROUP BY 1, 2 HAVING sum(line_value) IS NOT NULL)
SELECT category, CAST(rank AS INT) AS rank, product_code, CAST(total AS DOUBLE) AS total_sales FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY total DESC, product_code) AS rank FROM per)
WHERE rank <= 10
"""

KEY_AUDIT_SQL = WITH_STAR + """
, pk AS (
  SELECT 'dim_users' AS table_name, 'user_uuid' AS column_name,
         (SELECT count(*) FROM c_users WHERE user_uuid IS NULL) AS null_rows,
         (SELECT count(*) FROM (SELECT user_uuid FROM k_users GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys
  UNION ALL SELECT 'dim_card_details', 'card_number', (SELECT count(*) FROM c_cards WHERE card_number IS NULL),
         (SELECT count(*) FROM (SELECT card_number FROM k_cards GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_store_details', 'store_code', (SELECT count(*) FROM c_stores WHERE store_code IS NULL),
         (SELECT count(*) FROM (SELECT store_code FROM k_stores GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_products', 'product_code', (SELECT count(*) FROM c_products WHERE product_code IS NULL),
         (SELECT count(*) FROM (SELECT product_code FROM k_products GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_date_times', 'date_uuid', (SELECT count(*) FROM c_dates WHERE date_uuid IS NULL),
         (SELECT count(*) FROM (SELECT date_uuid FROM k_dates GROUP BY 1 HAVING count(*) > 1))),
fk AS (
  SELECT 'date_uuid' AS column_name, 'dim_date_times' AS referenced_table, count(*) FILTER (WHERE date_uuid IS NULL) AS null_rows,
         count(*) FILTER (WHERE date_uuid IS NOT NULL AND date_uuid NOT IN (SELECT date_uuid FROM dim_date_times)) AS orphan_rows FROM c_orders
  UNION ALL SELECT 'user_uuid', 'dim_users', count(*) FILTER (WHERE user_uuid IS NULL),
         count(*) FILTER (WHERE user_uuid IS NOT NULL AND user_uuid NOT IN (SELECT user_uuid FROM dim_users)) FROM c_orders
  UNION ALL SELECT 'card_number', 'dim_card_details', count(*) FILTER (WHERE card_number IS NULL),
         count(*) FILTER (WHERE card_number IS NOT NULL AND card_number NOT IN (SELECT card_number FROM dim_card_details)) FROM c_orders
  UNION ALL SELECT 'store_code', 'dim_store_details', count(*) FILTER (WHERE store_code IS NULL),
         count(*) FILTER (WHERE store_code IS NOT NULL AND store_code NOT IN (SELECT store_code FROM dim_store_details)) FROM c_orders
  UNION ALL SELECT 'product_code', 'dim_products', count(*) FILTER (WHERE product_code IS NULL),
         count(*) FILTER (WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_products)) FROM c_orders)
SELECT table_name, column_name, 'primary' AS kind, CAST(NULL AS VARCHAR) AS referenced_table, null_rows, duplicate_keys,
       CAST(0 AS BIGINT) AS orphan_rows FROM pk
UNION ALL
SELECT 'orders_table', column_name, 'foreign', referenced_table, null_rows, CAST(0 AS BIGINT), orphan_rows FROM fk
"""

_KEYED = [
    ("dim_users", "c_users", "user_uuid"),
    ("dim_card_details", "c_cards", "card_number"),
    ("dim_store_details", "c_stores", "store_code"),
    ("dim_products", "c_products", "product_code"),
    ("dim_date_times", "c_dates", "date_uuid"),
]

PRIMARY_KEY_VIOLATIONS_SQL = WITH_STAR + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{dim}' AS table_name, CAST({key} AS VARCHAR) AS key_value, count(*) AS row_count, "
    f"count(DISTINCT {src}) AS distinct_rows FROM {src} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2"
    for dim, src, key in _KEYED
)

ORPHAN_ORDERS_SQL = WITH_STAR + """
SELECT DISTINCT "index", column_name, value FROM (
  SELECT "index", 'date_uuid' AS column_name, date_uuid AS value, """ + sql_uuid("date_uuid") + """ AS k FROM load_orders
  UNION ALL SELECT "index", 'user_uuid', user_uuid, """ + sql_uuid("user_uuid") + """ FROM load_orders
  UNION ALL SELECT "index", 'card_number', card_number, """ + sql_digits("card_number") + """ FROM load_orders
  UNION ALL SELECT "index", 'store_code', store_code, """ + sql_store_code("store_code") + """ FROM load_orders
  UNION ALL SELECT "index", 'product_code', product_code, """ + sql_product_code("product_code") + """ FROM load_orders) s
WHERE k IS NOT NULL AND NOT (
     (column_name = 'date_uuid' AND k IN (SELECT date_uuid FROM dim_date_times))
  OR (column_name = 'user_uuid' AND k IN (SELECT user_uuid FROM dim_users))
  OR (column_name = 'card_number' AND k IN (SELECT card_number FROM dim_card_details))
  OR (column_name = 'store_code' AND k IN (SELECT store_code FROM dim_store_details))
  OR (column_name = 'product_code' AND k IN (SELECT product_code FROM dim_products)))
"""

LOAD_WAREHOUSE_SQL = WITH_STAR + """
SELECT 'orders_table' AS table_name, (SELECT count(*) FROM fact) AS row_count,
       (SELECT count(*) FROM c_orders) - (SELECT count(*) FROM fact) AS rejected_rows
""" + "".join(
    f"""UNION ALL SELECT '{dim}', (SELECT count(*) FROM {dim}),
       (SELECT count(*) FROM {src} WHERE {key} IS NULL)
       + (SELECT count(*) FROM k_{src[2:]} WHERE {key} IN (SELECT {key} FROM k_{src[2:]} GROUP BY 1 HAVING count(*) > 1))
"""
    for dim, src, key in _KEYED
)

NEAR_DUPLICATE_USERS_SQL = WITH_LOADS + f"""
, keyed AS (SELECT {sql_uuid('user_uuid')} AS user_uuid, "index", first_name, last_name FROM load_users)
SELECT user_uuid, count(*) AS rows, min("index") AS min_index, max("index") AS max_index,
       (count(DISTINCT first_name) > 1 OR count(DISTINCT last_name) > 1) AS names_differ
FROM keyed WHERE user_uuid IS NOT NULL GROUP BY user_uuid HAVING count(*) >= 2
"""

UPSERT_USERS_SQL = WITH_LOADS + f"""
, keyed AS (SELECT * REPLACE ({sql_uuid('user_uuid')} AS user_uuid) FROM load_users)
SELECT user_uuid, "index", first_name, last_name, date_of_birth, company, email_address, address, country,
       country_code, phone_number, join_date
FROM keyed WHERE user_uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_uuid ORDER BY "index" DESC) = 1
"""

UPSERT_STORE_DETAILS_SQL = WITH_LOADS + """
SELECT store_code, store_number, address, longitude, lat, latitude, locality, staff_numbers, opening_date,
       store_type, country_code, continent
FROM load_stores_timed WHERE store_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_code ORDER BY received_at DESC) = 1
"""

REMOVED_FLAGS_SQL = WITH_LOADS + f"""
SELECT "index", product_code, CASE removed WHEN 'Removed' THEN true WHEN 'Still_available' THEN false END AS is_removed,
       {sql_weight_class('weight_in_kg')} AS weight_category
FROM load_products
"""

STREAM_LOAD_ORDERS_SQL = LOAD_ORDERS_SQL
STREAM_MONTHS_BY_SALES_SQL = WITH_STAR + f"""
SELECT date_month AS month, {SALES} AS total_sales FROM lines GROUP BY date_month
"""
STREAM_DAILY_EVENT_COUNTS_SQL = WITH_LOADS + """
SELECT CAST(complete_timestamp AS DATE) AS sale_date, count(*) AS events FROM load_dates_kept GROUP BY 1
"""

REFERENCE_SQL: dict[str, str] = {
    "load_legacy_users": LOAD_LEGACY_USERS_SQL,
    "load_card_details": LOAD_CARD_DETAILS_SQL,
    "load_store_details": LOAD_STORE_DETAILS_SQL,
    "load_products": LOAD_PRODUCTS_SQL,
    "load_orders": LOAD_ORDERS_SQL,
    "load_date_events": LOAD_DATE_EVENTS_SQL,
    "parse_dates": PARSE_DATES_SQL,
    "product_weights": PRODUCT_WEIGHTS_SQL,
    "normalize_user_names": NORMALIZE_USER_NAMES_SQL,
    "card_expiry_dates": CARD_EXPIRY_DATES_SQL,
    "clean_card_numbers": CLEAN_CARD_NUMBERS_SQL,
    "staff_digits": STAFF_DIGITS_SQL,
    "product_prices": PRODUCT_PRICES_SQL,
    "canonical_uuids": CANONICAL_UUIDS_SQL,
    "code_shapes": CODE_SHAPES_SQL,
    "source_inventory": SOURCE_INVENTORY_SQL,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS_SQL,
    "store_fetch_outcomes": STORE_FETCH_OUTCOMES_SQL,
    "conform_star": CONFORM_STAR_SQL,
    "stores_per_country": STORES_PER_COUNTRY_SQL,
    "stores_per_locality": STORES_PER_LOCALITY_SQL,
    "months_by_sales": MONTHS_BY_SALES_SQL,
    "sales_per_month": SALES_PER_MONTH_SQL,
    "online_vs_offline": ONLINE_VS_OFFLINE_SQL,
    "store_type_share": STORE_TYPE_SHARE_SQL,
    "sales_by_year_month": SALES_BY_YEAR_MONTH_SQL,
    "staff_per_country": STAFF_PER_COUNTRY_SQL,
    "store_type_sales_in_country": STORE_TYPE_SALES_IN_COUNTRY_SQL,
    "sales_speed": SALES_SPEED_SQL,
    "sales_by_country_month": SALES_BY_COUNTRY_MONTH_SQL,
    "store_sales_summary": STORE_SALES_SUMMARY_SQL,
    "customer_spend": CUSTOMER_SPEND_SQL,
    "sales_by_time_period": SALES_BY_TIME_PERIOD_SQL,
    "sales_by_card_provider": SALES_BY_CARD_PROVIDER_SQL,
    "sales_by_customer_country": SALES_BY_CUSTOMER_COUNTRY_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "weight_category_sales": WEIGHT_CATEGORY_SALES_SQL,
    "removed_product_sales": REMOVED_PRODUCT_SALES_SQL,
    "category_sales_by_year": CATEGORY_SALES_BY_YEAR_SQL,
    "first_purchase_cohorts": FIRST_PURCHASE_COHORTS_SQL,
    "country_store_type_share": COUNTRY_STORE_TYPE_SHARE_SQL,
    "sales_channel_by_year": SALES_CHANNEL_BY_YEAR_SQL,
    "staff_per_store_type": STAFF_PER_STORE_TYPE_SQL,
    "monthly_active_customers": MONTHLY_ACTIVE_CUSTOMERS_SQL,
    "new_customers_by_join_month": NEW_CUSTOMERS_BY_JOIN_MONTH_SQL,
    "expired_card_sales": EXPIRED_CARD_SALES_SQL,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
    "year_over_year_month_sales": YEAR_OVER_YEAR_MONTH_SALES_SQL,
    "running_sales_by_year": RUNNING_SALES_BY_YEAR_SQL,
    "sale_gaps": SALE_GAPS_SQL,
    "store_sales_cadence": STORE_SALES_CADENCE_SQL,
    "top_products_by_category": TOP_PRODUCTS_BY_CATEGORY_SQL,
    "key_audit": KEY_AUDIT_SQL,
    "primary_key_violations": PRIMARY_KEY_VIOLATIONS_SQL,
    "orphan_orders": ORPHAN_ORDERS_SQL,
    "load_warehouse": LOAD_WAREHOUSE_SQL,
    "near_duplicate_users": NEAR_DUPLICATE_USERS_SQL,
    "upsert_users": UPSERT_USERS_SQL,
    "upsert_store_details": UPSERT_STORE_DETAILS_SQL,
    "removed_flags": REMOVED_FLAGS_SQL,
    "stream_load_orders": STREAM_LOAD_ORDERS_SQL,
    "stream_months_by_sales": STREAM_MONTHS_BY_SALES_SQL,
    "stream_daily_event_counts": STREAM_DAILY_EVENT_COUNTS_SQL,
}


def _null_sentinel_sql() -> str:
    from tillstar.sources.tables import RAW_SCHEMAS

    parts = []
    for table in ["legacy_users", "card_details", "product_catalog", "orders_table", "date_events"]:
        for field in RAW_SCHEMAS[table].fields:
            if field.dataType.typeName() != "string":
                continue
            c = f'"{field.name}"'
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) FILTER (WHERE {c} = 'NULL') AS null_text, "
                f"count(*) FILTER (WHERE length({c}) = 0) AS empty, count(*) FILTER (WHERE {c} = 'N/A') AS na FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_SENTINEL_PROFILE_SQL = _null_sentinel_sql()

_RULE_SQL = {
    "uuid": sql_uuid,
    "digits": sql_digits,
    "store_code": sql_store_code,
    "product_code": sql_product_code,
    "price": sql_price,
    "smallint": sql_smallint,
}
_LOAD_OUTPUTS = {
    "orders_table": "load_orders",
    "dim_users": "load_users",
    "dim_card_details": "load_cards",
    "dim_store_details": "load_stores",
    "dim_products": "load_products",
    "dim_date_times": "load_dates_kept",
}


def _rule_rejects_sql() -> str:
    from tillstar.plans.star import CONFORM_RULES

    parts = []
    for table, rules in CONFORM_RULES.items():
        for col, rule in rules:
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, CAST({col} AS VARCHAR) AS value, "
                f"count(*) AS cells FROM {_LOAD_OUTPUTS[table]} WHERE {col} IS NOT NULL AND ({_RULE_SQL[rule](col)}) IS NULL "
                f"GROUP BY 4"
            )
    return WITH_LOADS + "\nUNION ALL\n".join(parts)


RULE_REJECTS_SQL = _rule_rejects_sql()

# String columns of the six published star tables.
_STAR_TEXT_COLUMNS = {
    "orders_table": ["date_uuid", "user_uuid", "card_number", "store_code", "product_code"],
    "dim_users": [
        "first_name", "last_name", "company", "email_address", "address", "country", "country_code",
        "phone_number", "user_uuid",
    ],
    "dim_card_details": ["card_number", "expiry_date", "card_provider"],
    "dim_store_details": [
        "store_code", "address", "longitude", "lat", "latitude", "locality", "store_type", "country_code", "continent",
    ],
    "dim_products": ["product_name", "weight", "category", "EAN", "uuid", "removed", "product_code", "weight_category"],
    "dim_date_times": ["timestamp", "month", "year", "day", "time_period", "date_uuid"],
}

MAX_LENGTH_PROFILE_SQL = WITH_STAR + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
    f"CAST(coalesce(max(length({col})), 255) AS INTEGER) AS max_length FROM {'fact' if table == 'orders_table' else table}"
    for table, cols in _STAR_TEXT_COLUMNS.items()
    for col in cols
)

SALES_BY_WEEKDAY_HOUR_SQL = WITH_STAR + f"""
SELECT CAST(isodow(complete_timestamp) AS INT) AS weekday, CAST(hour(complete_timestamp) AS INT) AS hour,
       count(*) AS lines, CAST(coalesce(sum(product_quantity), 0) AS BIGINT) AS units, {SALES} AS total_sales
FROM lines GROUP BY 1, 2
"""

_USER_NULL_CELL = " OR ".join(f"{c} IS NULL" for c in ['"index"', *_USER_TEXT])
_PRODUCT_NULL_CELL = " OR ".join(f"{c} IS NULL" for c in ['"index"', *_PRODUCT_TEXT, "weight_in_kg"])

LOAD_REJECTS_SUMMARY_SQL = WITH_LOADS + f"""
, user_steps AS (
  SELECT 'null_cell' AS step FROM u0 WHERE {_USER_NULL_CELL}
  UNION ALL
  SELECT CASE WHEN NOT coalesce(regexp_full_match(country_code, '[A-Z]{{2}}'), false) THEN 'country_code'
              WHEN NOT coalesce(regexp_full_match(country, '[A-Za-z -]+'), false) THEN 'country'
              WHEN {sql_date('date_of_birth')} IS NULL THEN 'date_of_birth'
              WHEN {sql_date('join_date')} IS NULL THEN 'join_date' END
  FROM u2),
card_steps AS (
  SELECT CASE WHEN NOT coalesce(regexp_full_match(expiry_date, '[0-9]{{2}}/[0-9]{{2}}'), false) THEN 'expiry_date'
              WHEN NOT coalesce(regexp_full_match(replace(card_number, '?', ''), '[0-9]+'), false) THEN 'card_number'
              WHEN {sql_date('date_payment_confirmed')} IS NULL THEN 'date_payment_confirmed'
              WHEN NOT coalesce(card_provider IN ({_PROVIDERS}), false) THEN 'card_provider' END AS step
  FROM card_details),
store_steps AS (
  SELECT CASE WHEN store_number <> 0 AND coalesce(lat = 'NULL' OR regexp_full_match(lat, '[A-Za-z0-9]+'), false) THEN 'lat'
              WHEN store_number <> 0 AND NOT coalesce(regexp_full_match(locality, '[A-Za-z -]+'), false) THEN 'locality'
              WHEN {sql_date('opening_date')} IS NULL THEN 'opening_date' END AS step
  FROM patched),
product_steps AS (
  SELECT CASE WHEN NOT coalesce(removed IN ('Still_available', 'Removed'), false) THEN 'removed'
              WHEN {_PRODUCT_NULL_CELL} THEN 'null_cell'
              WHEN NOT coalesce(regexp_full_match(category, '[A-Za-z-]+'), false) THEN 'category'
              WHEN {sql_date('date_added')} IS NULL THEN 'date_added' END AS step
  FROM p1)
SELECT 'load_legacy_users' AS load_name, step, count(*) AS rows FROM user_steps WHERE step IS NOT NULL GROUP BY step
UNION ALL SELECT 'load_card_details', step, count(*) FROM card_steps WHERE step IS NOT NULL GROUP BY step
UNION ALL SELECT 'load_store_details', step, count(*) FROM store_steps WHERE step IS NOT NULL GROUP BY step
UNION ALL SELECT 'load_products', step, count(*) FROM product_steps WHERE step IS NOT NULL GROUP BY step
UNION ALL SELECT 'load_date_events', 'year', count(*) FROM date_events
  WHERE NOT coalesce(regexp_full_match(year, '[0-9]{{4}}'), false) HAVING count(*) > 0
UNION ALL SELECT 'load_date_events', 'complete_timestamp', count(*) FROM load_dates
  WHERE complete_timestamp IS NULL HAVING count(*) > 0
"""

_SOURCE_KEYS = {
    "date_uuid": ("dim_date_times", "c_dates", f"SELECT {sql_uuid('date_uuid')} AS k FROM date_events"),
    "user_uuid": ("dim_users", "c_users", f"SELECT {sql_uuid('user_uuid')} AS k FROM legacy_users"),
    "card_number": ("dim_card_details", "c_cards", f"SELECT {sql_digits("replace(card_number, '?', '')")} AS k FROM card_details"),
    "store_code": (
        "dim_store_details", "c_stores",
        f"SELECT {sql_store_code('code')} AS k FROM (SELECT json_extract_string(body, '$.store_code') AS code FROM store_responses WHERE http_status = 200)",
    ),
    "product_code": ("dim_products", "c_products", f"SELECT {sql_product_code('product_code')} AS k FROM product_catalog"),
}


def _lost_cause(column: str) -> str:
    dim, loaded, source = _SOURCE_KEYS[column]
    return f"""CASE WHEN {column} IN (SELECT {column} FROM {dim}) THEN NULL WHEN raw_{column} IS NULL THEN 'missing' WHEN {column} IS NULL THEN 'malformed'
       WHEN {column} IN (SELECT {column} FROM {loaded} WHERE {column} IS NOT NULL) THEN 'conflicting'
       WHEN {column} IN (SELECT k FROM ({source}) WHERE k IS NOT NULL) THEN 'dropped' ELSE 'unknown' END AS why_{column}"""


LOST_SALES_CAUSES_SQL = WITH_STAR.rstrip() + f""",
both_keys AS (
  SELECT {", ".join(f"{c} AS raw_{c}" for c in _SOURCE_KEYS)}, {sql_uuid('date_uuid')} AS date_uuid, {sql_uuid('user_uuid')} AS user_uuid,
         {sql_digits('card_number')} AS card_number, {sql_store_code('store_code')} AS store_code,
         {sql_product_code('product_code')} AS product_code, {sql_smallint('product_quantity')} AS product_quantity
  FROM load_orders),
causes AS (SELECT product_quantity, {", ".join(_lost_cause(c) for c in _SOURCE_KEYS)} FROM both_keys),
counted AS (SELECT *, {" + ".join(f"CAST(why_{c} IS NOT NULL AS INT)" for c in _SOURCE_KEYS)} AS n FROM causes),
listed AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, why_{c} AS cause, n, product_quantity FROM counted" for c in _SOURCE_KEYS)})
SELECT column_name, cause, count(*) AS lines, count(*) FILTER (n = 1) AS sole_lines,
       CAST(coalesce(sum(product_quantity) FILTER (n = 1), 0) AS BIGINT) AS sole_units
FROM listed WHERE cause IS NOT NULL GROUP BY 1, 2
"""


def _agreed(column: str) -> str:
    return f"CASE WHEN min({column}) = max({column}) THEN min({column}) END AS {column}"


RESCUE_LOST_SALES_SQL = WITH_STAR.rstrip() + f""",
all_times AS (
  SELECT {sql_uuid('date_uuid')} AS date_uuid, {_agreed('complete_timestamp')} FROM load_dates GROUP BY 1),
all_stores AS (
  SELECT {sql_store_code('store_code')} AS store_code, {_agreed("store_type")}, {_agreed("country_code")}
  FROM (SELECT store_code, NULLIF(store_type, 'NULL') AS store_type, NULLIF(country_code, 'NULL') AS country_code FROM patched) GROUP BY 1),
all_products AS (
  SELECT {sql_product_code('product_code')} AS product_code, {_agreed("product_price")}
  FROM (SELECT product_code, {sql_price('product_price')} AS product_price FROM p0) GROUP BY 1)
SELECT o.date_uuid, o.user_uuid, o.card_number, o.store_code, o.product_code, o.product_quantity,
       if(d.date_uuid IS NULL, ad.complete_timestamp, d.complete_timestamp) AS complete_timestamp,
       if(s.store_code IS NULL, a.store_type, s.store_type) AS store_type, if(s.store_code IS NULL, a.country_code, s.country_code) AS country_code,
       if(p.product_code IS NULL, ap.product_price, p.product_price) AS product_price,
       d.date_uuid IS NULL OR s.store_code IS NULL OR p.product_code IS NULL OR u.user_uuid IS NULL OR c.card_number IS NULL AS rescued
FROM c_orders o LEFT JOIN dim_date_times d USING (date_uuid) LEFT JOIN dim_store_details s USING (store_code)
LEFT JOIN dim_products p USING (product_code) LEFT JOIN dim_users u USING (user_uuid) LEFT JOIN dim_card_details c USING (card_number)
LEFT JOIN all_times ad ON ad.date_uuid = o.date_uuid LEFT JOIN all_stores a ON a.store_code = o.store_code
LEFT JOIN all_products ap ON ap.product_code = o.product_code
WHERE {_not_null([f"o.{c}" for c in _SOURCE_KEYS])}
"""

_DEGREES = "regexp_full_match({0}, '-?[0-9]*[.]?[0-9]+') AND abs(TRY_CAST({0} AS DOUBLE)) <= {1}"
IMPOSSIBLE_CARD_TRIPS_SQL = WITH_STAR.rstrip() + f""",
places AS (
  SELECT store_code, radians(TRY_CAST(longitude AS DOUBLE)) AS x, radians(TRY_CAST(latitude AS DOUBLE)) AS y FROM dim_store_details
  WHERE locality IS DISTINCT FROM 'online' AND {_DEGREES.format("longitude", 180)} AND {_DEGREES.format("latitude", 90)}),
uses AS (SELECT DISTINCT card_number, date_uuid, store_code, complete_timestamp AS t, x, y FROM lines JOIN places USING (store_code)),
trips AS (
  SELECT a.card_number, a.date_uuid AS first_date_uuid, a.store_code AS first_store_code, b.date_uuid AS second_date_uuid,
         b.store_code AS second_store_code, (epoch(b.t) - epoch(a.t)) / 3600 AS hours,
         2 * 6371 * asin(sqrt(least(1, sin((b.y - a.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ** 2))) AS km
  FROM uses a JOIN uses b ON a.card_number = b.card_number AND a.store_code <> b.store_code
   AND (a.t < b.t OR (a.t = b.t AND (a.date_uuid, a.store_code) < (b.date_uuid, b.store_code))))
SELECT card_number, first_date_uuid, first_store_code, second_date_uuid, second_store_code, km, hours FROM trips WHERE km > 900 * hours
"""

STREAM_TIMED_ORDERS_SQL = WITH_STAR.rstrip() + """,
times AS (SELECT date_uuid, min(complete_timestamp) AS t FROM c_dates GROUP BY 1 HAVING min(complete_timestamp) = max(complete_timestamp))
SELECT "index", o.date_uuid, l.user_uuid, l.card_number, l.store_code, l.product_code, l.product_quantity, t AS complete_timestamp
FROM (SELECT *, """ + sql_uuid("date_uuid") + """ AS k FROM load_orders) l JOIN times o ON o.date_uuid = l.k
"""

REFERENCE_SQL.update(
    {
        "sales_by_weekday_hour": SALES_BY_WEEKDAY_HOUR_SQL,
        "load_rejects_summary": LOAD_REJECTS_SUMMARY_SQL,
        "null_sentinel_profile": NULL_SENTINEL_PROFILE_SQL,
        "rule_rejects": RULE_REJECTS_SQL,
        "max_length_profile": MAX_LENGTH_PROFILE_SQL,
    }
)

STORE_OBSERVATIONS = f"""
all_replies AS (
  SELECT store_number, received_at, http_status, body, 0 AS run FROM store_responses
  UNION ALL SELECT store_number, received_at, http_status, body, 1 FROM store_refetches),
all_bodies AS (
  SELECT store_number, received_at, run, {", ".join(f"json_extract_string(body, '$.{f}') AS {f}" for f in _STORE_FIELDS)}
  FROM all_replies WHERE http_status = 200 AND json_type(body) = 'OBJECT'),
observations AS (
  SELECT store_number, {sql_store_code('store_code')} AS store_code, received_at, run,
         if(store_number = 0, 'online', address) AS address, if(store_number = 0, '1', longitude) AS longitude,
         if(store_number = 0, '1', lat) AS lat, if(store_number = 0, '1', latitude) AS latitude,
         if(store_number = 0, 'online', locality) AS locality,
         CASE WHEN staff_numbers IS NULL THEN NULL
              ELSE CAST('0' || regexp_replace(staff_numbers, '[^0-9]', '', 'g') AS BIGINT) END AS staff_numbers,
         {sql_date('opening_date')} AS opening_date, store_type, country_code,
         CASE continent WHEN 'eeEurope' THEN 'Europe' WHEN 'eeAmerica' THEN 'America' ELSE continent END AS continent
  FROM all_bodies
  WHERE (store_number = 0 OR NOT coalesce(regexp_full_match(lat, '[A-Za-z0-9]+'), false))
    AND (store_number = 0 OR (regexp_full_match(locality, '[A-Za-z -]+') AND locality <> 'NULL'))
    AND {sql_date('opening_date')} IS NOT NULL),
observed AS (
  SELECT * EXCLUDE (run) FROM observations WHERE store_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_code, received_at ORDER BY store_number DESC, run DESC) = 1),
texted AS (SELECT observed AS o, to_json(struct_pack(a := store_number, b := address, c := longitude, d := lat, e := latitude,
  f := locality, g := staff_numbers, h := opening_date, i := store_type, j := country_code, k := continent)) AS details FROM observed),
starts AS (
  SELECT o, lag(details) OVER (PARTITION BY o.store_code ORDER BY o.received_at) IS DISTINCT FROM details AS new FROM texted),
versions AS (
  SELECT unnest(o), lead(o.received_at) OVER (PARTITION BY o.store_code ORDER BY o.received_at) AS valid_to FROM starts WHERE new)
"""

_STORE_COLUMNS = """store_number, store_code, address, longitude, lat, latitude, locality, staff_numbers, opening_date, store_type,
       country_code, continent"""

STORE_HISTORY_SQL = "WITH " + STORE_OBSERVATIONS.strip() + f"""
SELECT {_STORE_COLUMNS}, received_at AS valid_from, valid_to, valid_to IS NULL AS is_current FROM versions
"""

REFRESH_WAREHOUSE_SQL = WITH_STAR.rstrip() + ",\n" + STORE_OBSERVATIONS.strip() + f""",
merged AS (
  SELECT "index", date_uuid, user_uuid, card_number, store_code, product_code, product_quantity FROM later_orders
  UNION ALL SELECT * FROM load_orders WHERE "index" NOT IN (SELECT "index" FROM later_orders)),
keyed AS (
  SELECT {sql_uuid('date_uuid')} AS date_uuid, {sql_uuid('user_uuid')} AS user_uuid, {sql_digits('card_number')} AS card_number,
         {sql_store_code('store_code')} AS store_code, {sql_product_code('product_code')} AS product_code,
         {sql_smallint('product_quantity')} AS product_quantity FROM merged)
SELECT * FROM keyed
WHERE date_uuid IN (SELECT date_uuid FROM dim_date_times) AND user_uuid IN (SELECT user_uuid FROM dim_users)
  AND card_number IN (SELECT card_number FROM dim_card_details) AND store_code IN (SELECT store_code FROM versions)
  AND product_code IN (SELECT product_code FROM dim_products)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = WITH_STAR.rstrip() + """,
bought AS (SELECT DISTINCT user_uuid, product_code FROM fact),
buyers AS (SELECT product_code, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
  SELECT a.product_code, b.product_code AS other_product_code, count(*) AS customers
  FROM bought a JOIN bought b ON a.user_uuid = b.user_uuid AND a.product_code <> b.product_code GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_code ORDER BY customers DESC, other_product_code) AS INT) AS rank FROM pairs)
SELECT product_code, other_product_code, rank, customers, customers / a.n AS share,
       customers / a.n / (b.n / (SELECT count(DISTINCT user_uuid) FROM bought)) AS lift
FROM ranked JOIN buyers a USING (product_code) JOIN buyers b ON other_product_code = b.product_code WHERE rank <= 10
"""

EXPIRE_CUSTOMERS_SQL = WITH_STAR.rstrip() + """,
activity AS (SELECT user_uuid, max(complete_timestamp) AS last_sale FROM lines GROUP BY 1),
judged AS (
  SELECT u.*, coalesce(coalesce(last_sale, CAST(join_date AS TIMESTAMP)) < (SELECT max(last_sale) - INTERVAL 6 YEAR FROM activity), false) AS expired
  FROM dim_users u LEFT JOIN activity USING (user_uuid))
SELECT user_uuid, "index", if(expired, NULL, first_name) AS first_name, if(expired, NULL, last_name) AS last_name,
       if(expired, NULL, date_of_birth) AS date_of_birth, if(expired, NULL, company) AS company,
       if(expired, NULL, email_address) AS email_address, if(expired, NULL, address) AS address, country, country_code,
       if(expired, NULL, phone_number) AS phone_number, join_date, expired
FROM judged
"""


def _text_width(table: str, column: str, rule: str, shape: str, free: bool) -> str:
    fits = f"regexp_full_match({column}, '{shape}')"
    width = "255" if free else f"coalesce(max(CASE WHEN {fits} THEN length({column}) END), 255)"
    cut = f"count(*) FILTER ({fits} AND length({column}) > 255)" if free else "0"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) FILTER (NOT {fits}) AS failed_cells,
       CAST({cut} AS BIGINT) AS cut_cells, CAST({width} AS INT) AS width FROM {table}"""


_NAME_SHAPE, _NUMBER_SHAPE = "[A-Za-z ._''-]+", "-?[0-9]*[.]?[0-9]+"
CONFORM_STAR_TEXTS_SQL = WITH_STAR + "\nUNION ALL ".join(
    [_text_width("dim_users", c, "text", _NAME_SHAPE, c != "country_code") for c in ("first_name", "last_name", "country_code")]
    + [_text_width("dim_store_details", c, "text", _NAME_SHAPE, c != "country_code") for c in ("locality", "store_type", "continent", "country_code")]
    + [_text_width("dim_date_times", c, "number", _NUMBER_SHAPE, False) for c in ("day", "month", "year")]
    + [_text_width("dim_date_times", "time_period", "text", _NAME_SHAPE, False), _text_width("dim_card_details", "expiry_date", "expiry", "[0-9]{2}/[0-9]{2}", False)]
)

FLAT_SALES_SQL = WITH_STAR + """
SELECT date_uuid, user_uuid, card_number, store_code, l.product_code, product_quantity, complete_timestamp,
       user_country AS customer_country_code, card_provider, store_type, locality, store_country AS store_country_code,
       p.product_name, l.category, p.product_price, CAST(line_value AS DOUBLE) AS line_value
FROM lines l JOIN dim_products p ON p.product_code = l.product_code
"""

_REFRESHED_LINES = f""",
merged AS (
  SELECT "index", date_uuid, user_uuid, card_number, store_code, product_code, product_quantity FROM later_orders
  UNION ALL SELECT * FROM load_orders WHERE "index" NOT IN (SELECT "index" FROM later_orders)),
after_lines AS (
  SELECT m."index", d.complete_timestamp,
         coalesce(CAST({sql_smallint('product_quantity')} AS DECIMAL(18, 0)) * CAST(p.product_price AS DECIMAL(18, 2)), 0) AS v
  FROM merged m JOIN dim_date_times d ON d.date_uuid = {sql_uuid('m.date_uuid')} JOIN dim_products p ON p.product_code = m.product_code
  WHERE {sql_uuid('m.user_uuid')} IN (SELECT user_uuid FROM dim_users) AND m.card_number IN (SELECT card_number FROM dim_card_details)
    AND m.store_code IN (SELECT store_code FROM versions)),
sides AS (
  SELECT "index", date_trunc('month', complete_timestamp) AS m, coalesce(line_value, 0) AS b, 0 AS a, 1 AS nb, 0 AS na FROM lines
  UNION ALL SELECT "index", date_trunc('month', complete_timestamp), 0, v, 0, 1 FROM after_lines),
orders_by_month AS (SELECT "index", m, sum(b) AS b, sum(a) AS a, sum(nb) AS nb, sum(na) AS na FROM sides GROUP BY 1, 2)"""

SALES_RESTATEMENT_SQL = WITH_STAR.rstrip() + ",\n" + STORE_OBSERVATIONS.strip() + _REFRESHED_LINES + """
SELECT CAST(m AS DATE) AS month_start, CAST(sum(b) AS DOUBLE) AS sales_before, CAST(sum(a) AS DOUBLE) AS sales_after,
       CAST(sum(if(nb = 0, a, 0)) AS DOUBLE) AS added, CAST(sum(if(na = 0, b, 0)) AS DOUBLE) AS withdrawn,
       CAST(sum(if(na > 0 AND nb > 0, a - b, 0)) AS DOUBLE) AS corrected
FROM orders_by_month GROUP BY m
"""

REFERENCE_SQL.update(
    {
        "flat_sales": FLAT_SALES_SQL,
        "lost_sales_causes": LOST_SALES_CAUSES_SQL,
        "rescue_lost_sales": RESCUE_LOST_SALES_SQL,
        "impossible_card_trips": IMPOSSIBLE_CARD_TRIPS_SQL,
        "stream_timed_orders": STREAM_TIMED_ORDERS_SQL,
        "sales_restatement": SALES_RESTATEMENT_SQL,
        "store_history": STORE_HISTORY_SQL,
        "refresh_warehouse": REFRESH_WAREHOUSE_SQL,
        "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
        "expire_customers": EXPIRE_CUSTOMERS_SQL,
        "conform_star_texts": CONFORM_STAR_TEXTS_SQL,
    }
)
