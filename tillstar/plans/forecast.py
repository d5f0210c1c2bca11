"""Sales forecasts from monthly totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Months that the trend is fitted on, and the shortest history that gives a forecast.
TREND_MONTHS = 24


def monthly_totals(star: Mapping[str, DataFrame]) -> DataFrame:
    """Pence sold in every month from the first to the last one with a sale line; months without any have none."""
    sold = star["sales_lines"].groupBy(F.trunc("complete_timestamp", "month").alias("month_start")).agg(F.coalesce(F.sum("line_pence"), F.lit(0)).cast("double").alias("pence"))
    # An empty history has no bounds and so no months.
    months = sold.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last")).dropna()
    months = months.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month_start"))
    return months.join(sold, "month_start", "left").fillna(0.0, ["pence"])


def sales_forecast(star: Mapping[str, DataFrame], months: int = 12) -> DataFrame:
    """Expected sales of the ``months`` after the last one, next to those a year earlier.

    A month's season is how far it usually lies above or below the average of
    the year around it. The trend is a straight line through the last two years without their
    seasons; it is continued at half its slope, as growth rarely lasts. Histories under two
    years give no forecast.
    """
    # From here on there is one row for each month of history, so windows over all of them are small.
    in_time = Window.orderBy("month_start")
    totals = monthly_totals(star).withColumns({"t": F.row_number().over(in_time), "count": F.count("*").over(Window.partitionBy())})
    # The year around a month: eleven months in full, and half of the same month before and after.
    ends = (F.lag("pence", 6).over(in_time) + F.lead("pence", 6).over(in_time)) / 2
    around = (F.sum("pence").over(in_time.rowsBetween(-5, 5)) + ends) / 12
    ratios = totals.withColumn("ratio", F.col("pence") / F.nullif(around, F.lit(0.0)))
    seasons = ratios.groupBy(F.month("month_start").alias("month")).agg(F.coalesce(F.avg("ratio"), F.lit(1.0)).alias("season"))
    seasons = seasons.withColumn("season", F.col("season") / F.coalesce(F.nullif(F.avg("season").over(Window.partitionBy()), F.lit(0.0)), F.lit(1.0)))
    level = totals.where(F.col("t") > F.col("count") - TREND_MONTHS).join(seasons, F.month("month_start") == F.col("month"))
    level = level.withColumn("level", F.col("pence") / F.nullif("season", F.lit(0.0)))
    trend = level.agg(
        F.max("month_start").alias("last"), F.max("t").alias("end"), F.max("count").alias("count"),
        F.avg("level").alias("mean"), F.avg("t").alias("middle"), F.coalesce(F.regr_slope("level", "t"), F.lit(0.0)).alias("slope"),
    ).where("last is not null")
    ahead = trend.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(months)))).withColumn("month_start", F.add_months("last", F.col("ahead")))
    line = F.col("mean") + F.col("slope") * (F.col("end") - F.col("middle") + F.col("ahead") / 2)
    expected = F.when(F.col("count") >= TREND_MONTHS, F.greatest(line, F.lit(0.0)) * F.col("season") / 100)
    earlier = totals.select(F.add_months("month_start", 12).alias("month_start"), (F.col("pence") / 100).alias("year_earlier"))
    joined = ahead.join(seasons, F.month("month_start") == F.col("month"), "left").join(earlier, "month_start", "left")
    return joined.select("month_start", "year_earlier", expected.alias("expected_sales"))
