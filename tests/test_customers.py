"""Baskets, forecasts, erased customers and sized texts. All rows are made up for the tests."""

import datetime as dt
import itertools
import json
import random

import pytest
from tillstar.plans import forecast, sized_texts


def sales(spark, totals, start=2018, factor=1):
    """One line for each month's total, and a line without value at each end."""
    rows = [(dt.datetime(start + k // 12, k % 12 + 1, 5), None if total is None else int(total * factor)) for k, total in enumerate(totals) if total != 0]
    return {"sales_lines": spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "complete_timestamp timestamp_ntz, line_pence long")}


def expected_sales(star):
    return [r.expected_sales for r in sorted(forecast.sales_forecast(star).collect(), key=lambda r: r.month_start)]


def test_forecast_laws(spark):
    year = [500_000, 40_000, 70_000, 90_000, 300_000, 20_000, 10_000, 80_000, 60_000, 100_000, 700_000, 999_000]
    rows = sorted(forecast.sales_forecast(sales(spark, year * 3)).collect())
    assert [r.month_start for r in rows] == [dt.date(2021, m, 1) for m in range(1, 13)]
    assert [r.year_earlier for r in rows] == [v / 100 for v in year]
    assert [r.expected_sales for r in rows] == pytest.approx([v / 100 for v in year], rel=0.05)
    rng = random.Random(2)
    growing = [rng.randrange(50_000, 90_000) * (1 + k / 20) for k in range(41)]
    base = expected_sales(sales(spark, growing))
    assert expected_sales(sales(spark, growing, factor=7)) == pytest.approx([7 * v for v in base], rel=0.01)
    assert sum(base) > sum(growing[-12:]) / 100


def test_forecast_of_short_and_broken_histories(spark):
    short = forecast.sales_forecast(sales(spark, [100] * 23)).collect()
    assert len(short) == 12 and all(r.expected_sales is None for r in short)
    assert forecast.sales_forecast(sales(spark, [])).count() == 0
    gaps = expected_sales(sales(spark, [100, 0, None, 300] * 9))
    assert len(gaps) == 12 and all(v is not None and v >= 0 for v in gaps)


def test_fitting_texts_twice_changes_nothing(spark):
    rows = [("Ann", "O'Neil", "DE"), ("b" * 300, "Zoë", "1"), (None, "", "GB")]
    users = spark.createDataFrame(rows, ["first_name", "last_name", "country_code"])
    once = sized_texts.fit_texts(users, "dim_users")
    assert [tuple(r) for r in once.collect()] == [("Ann", "O'Neil", "DE"), ("b" * 255, None, None), (None, None, "GB")]
    assert sized_texts.fit_texts(once, "dim_users").exceptAll(once).count() == 0
    assert {(r.column_name, r.rule, r.value, r.cells) for r in sized_texts.failing_texts(users, "dim_users").collect()} == {("last_name", "text", "Zoë", 1), ("last_name", "text", "", 1), ("country_code", "text", "1", 1)}
