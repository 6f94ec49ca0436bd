"""Daily sales forecast by seasonal smoothing, with a test on the last weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import schemas


def daily_sales(grain: DataFrame) -> DataFrame:
    """``day, orders, revenue`` for every day from the first order date to the last, 0 on days without orders."""
    dated = grain.where("OrderDate is not null").groupBy(F.col("OrderDate").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("TotalAmount").alias("revenue"))
    days = dated.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    return days.join(dated, "day", "left").select(
        "day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), F.coalesce("revenue", F.lit(0)).cast(schemas.TOTAL).alias("revenue"))


def sales_forecast(sales: DataFrame, test_weeks: int = 12, ahead_days: int = 28, memory: float = 0.8) -> DataFrame:
    """``day, orders, revenue, orders_forecast, revenue_forecast`` of the last ``test_weeks`` weeks and ``ahead_days`` days to come.

    ``sales`` is ``daily_sales``, one row per day.  A day's forecast is the mean of the same weekday in all earlier
    weeks, each week counting ``memory`` times as much as the one after it.  A test week is
    forecast from the days before it alone.
    """
    last = sales.agg(F.max("day").alias("last")).where("last is not null")
    days = last.select("last", F.explode(F.sequence(F.date_sub("last", 7 * test_weeks - 1), F.date_add("last", ahead_days))).alias("day"))
    # The first day that the forecast may not know: the start of the day's test week, or the first day to come.
    back = F.ceil((F.datediff("last", "day") + 1) / F.lit(7)).cast("int")
    wanted = days.withColumn("unknown", F.date_sub(F.date_add("last", 1), 7 * F.greatest(back, F.lit(0))))
    past = sales.select(F.col("day").alias("past"), F.col("orders").alias("o"), F.col("revenue").cast("double").alias("r"))
    known = wanted.join(past, (F.dayofweek("day") == F.dayofweek("past")) & (F.col("past") < F.col("unknown")), "left")
    weight = F.pow(F.lit(memory), F.datediff("day", "past") / 7)
    smoothed = known.groupBy("day").agg(*[
        (F.sum(F.col(c) * weight) / F.sum(weight)).alias(name) for c, name in (("o", "orders_forecast"), ("r", "revenue_forecast"))])
    return smoothed.join(sales, "day", "left").select("day", "orders", "revenue", "orders_forecast", "revenue_forecast")


def forecast_errors(forecast: DataFrame, sales: DataFrame) -> DataFrame:
    """``measure, forecast_error, repeat_error``: mean absolute errors over the test days, beside those of repeating the week before."""
    before = sales.select(F.date_add("day", 7).alias("day"), F.col("orders").alias("o"), F.col("revenue").alias("r"))
    rows = forecast.where("orders is not null").join(before, "day")
    return rows.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.abs(F.col(m).cast("double") - F.col(f"{m}_forecast")).alias("f"), F.abs(F.col(m) - F.col(o)).cast("double").alias("b"))
        for m, o in (("orders", "o"), ("revenue", "r"))]))).groupBy("measure").agg(F.avg("f").alias("forecast_error"), F.avg("b").alias("repeat_error"))
