import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar.functions import codes, dates, measures, text


def one_column(spark, rows, fn, kind="string"):
    df = spark.createDataFrame([(r,) for r in rows], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


DATE_CASES = [
    ("1968-10-16", dt.date(1968, 10, 16)),
    ("1968/10/16", dt.date(1968, 10, 16)),
    ("1968 October 16", dt.date(1968, 10, 16)),
    ("1968 oct 16", dt.date(1968, 10, 16)),
    ("October 1968 16", dt.date(1968, 10, 16)),
    ("16 Oct 1968", dt.date(1968, 10, 16)),
    ("16 OCTOBER 1968", dt.date(1968, 10, 16)),
    ("October 16, 1968", dt.date(1968, 10, 16)),
    ("Oct 16, 1968", dt.date(1968, 10, 16)),
    ("19681016", dt.date(1968, 10, 16)),
    ("1968-10-16 08:30:00", dt.date(1968, 10, 16)),
    ("03/04/2020", dt.date(2020, 3, 4)),
    ("13/04/2020", dt.date(2020, 4, 13)),
    ("2021-02-30", None),
    ("2020-02-29", dt.date(2020, 2, 29)),
    ("NULL", None),
    ("XKQZ7PLM2A", None),
    ("", None),
    (None, None),
    ("October 1968", None),
    ("1968-10-16\n", None),
    (" 1968-10-16", None),
    ("1968 Sept 16", None),
    ("1968-10-16 24:00:00", None),
    ("68-10-16", None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_free_date(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = one_column(spark, [c[0] for c in DATE_CASES], dates.parse_free_date)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == [c[1] for c in DATE_CASES]


def test_parse_free_date_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append(one_column(spark, ["2020-03-08", "8 March 2020"], dates.parse_free_date))
    spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2] == [dt.date(2020, 3, 8)] * 2


def test_expiry_to_timestamp(spark):
    got = one_column(spark, ["09/26", "01/68", "01/69", "13/25", "1/25", None, "00/20"], dates.expiry_to_timestamp)
    assert got == [
        dt.datetime(2026, 9, 1), dt.datetime(2068, 1, 1), dt.datetime(1969, 1, 1), None, None, None, None,
    ]


def test_assemble_timestamp_and_dst_gap(spark):
    df = spark.createDataFrame(
        [("2012", "9", "1", "22:00:06"), ("2021", "2", "30", "10:00:00"), ("2020", "3", "8", "02:30:00"),
         ("2020", "x", "8", "02:30:00"), ("2020", "3", "8", "2:30")],
        "y string, m string, d string, t string",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select(dates.assemble_timestamp(F.col("y"), F.col("m"), F.col("d"), F.col("t")).alias("ts")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.ts for r in rows] == [dt.datetime(2012, 9, 1, 22, 0, 6), None, dt.datetime(2020, 3, 8, 2, 30), None, None]


def test_format_duration(spark):
    got = one_column(spark, [8233.9, 90001.0, None, 0.4], dates.format_duration, "double")
    assert got == [
        "02 hours, 17 minutes, 13 seconds",
        "25 hours, 00 minutes, 01 seconds",
        None,
        "00 hours, 00 minutes, 00 seconds",
    ]


def test_weight_to_kg_and_category(spark):
    cases = {
        "1.6kg": 1.6, "1.6KG": 1.6, "500g": 0.5, "500ml": 0.5, "16oz": 0.4535923696, "12 x 100g": 1.2,
        "12x100g": 1.2, "77g .": 0.077, "5lb": 0.0, "1.5 kg": None, "2 x 1.5kg": None, "100": None,
        "1.2.3kg": None, "NULL": None,
    }
    got = one_column(spark, list(cases), measures.weight_to_kg)
    for expected, value in zip(cases.values(), got):
        assert (value is None and expected is None) or value == pytest.approx(expected)
    classes = one_column(spark, [1.999, 2.0, 39.9, 40.0, 140.0, None], measures.weight_category, "double")
    assert classes == ["Light", "Mid_Sized", "Mid_Sized", "Heavy", "Truck_Required", "Unknown"]


def test_names(spark):
    # Names made up for the test, with accents, padding and other scripts.
    raw = ["\tJürgen ", "Weiß", "Søren", "O'Neil", "ÆSIR", "Œuvre", "Þór", "  Zoë\n", "Γιώργος", "Иван", "JÜRGEN"]
    normalized = one_column(spark, raw, text.normalize_name)
    assert normalized == ["jurgen", "weiss", "soren", "o'neil", "aesir", "oeuvre", "thor", "zoe", "γιώργος", "иван", "jurgen"]
    twice = one_column(spark, normalized, text.normalize_name)
    assert twice == normalized
    valid = one_column(spark, normalized, lambda c: text.valid_name(c))
    assert valid[:8] == normalized[:8] and valid[8] is None and valid[9] is None


def test_codes(spark):
    assert one_column(spark, ["  00000000-0000-4000-8000-00000000000A ", "0000000000004000800000000000000a", "NULL", None],
                      codes.canonical_uuid) == ["00000000-0000-4000-8000-00000000000a", None, None, None]
    assert one_column(spark, ["007", "12 34", "12\n", None], codes.valid_digits) == ["007", None, None, None]
    assert one_column(spark, ["WEB-1388012W", "AB-1-2", "AB1"], codes.valid_store_code) == ["WEB-1388012W", None, None]
    assert one_column(spark, ["A8-4686892S", "A-1", "ABC-1"], codes.valid_product_code) == ["A8-4686892S", None, None]
    assert one_column(spark, ["??4000123", "card_number", "12 34"], codes.clean_card_number) == ["4000123", None, None]
    prices = one_column(spark, ["£9.99", "9.99£", "£1,299.00", ".5", "1d", "5.", "1e3", "NULL", "-2.5"], codes.price_value)
    assert prices == [9.99, None, None, 0.5, None, None, None, None, -2.5]
    staff = one_column(spark, ["J78", "3n9", "-5", "abc", None, "0007"], codes.digits_to_int)
    assert staff == [78, 39, 5, 0, None, 7]
    small = one_column(spark, [32767, 32768, -32768, -32769, None], codes.to_smallint, "long")
    assert small == [32767, None, -32768, None, None]


def test_line_value_is_exact_in_pence(spark):
    df = spark.createDataFrame([(3, 0.1), (3, 0.2), (None, 1.0), (2, None)], "q long, p double")
    total = df.agg(codes.pence_to_pounds(F.sum(codes.line_pence(F.col("q"), F.col("p")))).alias("t")).first().t
    assert total == 0.9


def test_validators_and_casts(spark):
    from tillstar.functions import casts

    assert one_column(spark, [".5", "5.", "+5", "1e3", "1,000", "-2"], casts.valid_number) == [".5", None, None, None, None, "-2"]
    assert one_column(spark, ["13/25", "1/25", "09/26"], casts.valid_expiry) == ["13/25", None, "09/26"]
    assert one_column(spark, ["2020-2-3", "2021-02-30", "2020/02/03"], casts.valid_iso_date) == [dt.date(2020, 2, 3), None, None]
    df = spark.createDataFrame([("abcdef",), (None,)], "v string")
    out = df.select(casts.cast_varchar(F.col("v"), 3, "v3"))
    assert [r.v3 for r in out.collect()] == ["abc", None]
    assert out.schema["v3"].metadata == {"maxLength": 3}
    assert one_column(spark, ["2020-01-02", "x"], casts.cast_date) == [dt.date(2020, 1, 2), None]
    assert one_column(spark, ["1.5", "x"], casts.cast_double) == [1.5, None]
    assert one_column(spark, ["Removed", "Still_available", "x"], lambda c: casts.map_boolean(c, "Removed", "Still_available")) == [True, False, None]


def test_session_helpers(spark):
    from tillstar import session

    session.apply_recommended(spark)
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert session.shuffle_partitions_for(0) == 8
    assert session.shuffle_partitions_for(10 * 1024**4) == 81920


def test_folding_covers_all_latin_letters_and_counts_all_longs(spark):
    from pyspark.sql import functions as F

    from tillstar.functions import codes, text

    row = spark.range(1).select(text.normalize_name(F.lit("Nguyễn")), text.normalize_name(F.lit("Trần")), codes.digits_to_int(F.lit("1234567890123456789"))).first()
    assert tuple(row) == ("nguyen", "tran", 1234567890123456789)
