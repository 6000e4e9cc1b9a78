"""Next-hour forecasts for any number of hourly series in one job, such as one for each product.

A series is often a few orders in weeks, too little to learn a daily rhythm
from.  All series therefore share one: how orders spread over the hours of the
day and the days of the week.  What a series adds is its level, the rate that
makes its own orders likeliest under that rhythm when recent hours count more.
That rate is a ratio of two sums, so fitting every series takes one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HALF_LIFE_DAYS = 14


def _hour_number(column: str) -> Column:
    """Whole hours since 1970, in UTC."""
    return F.floor(F.unix_seconds(column) / 3600)


def _shares(hours: DataFrame, part: Column, name: str) -> DataFrame:
    """Orders of each ``part`` of the calendar against an average hour; one order more keeps them above zero."""
    mean = F.sum(F.sum("orders")).over(Window.partitionBy()) / F.sum(F.count("*")).over(Window.partitionBy())
    return hours.groupBy(part.alias(name)).agg(
        ((F.sum("orders") + 1) / (F.count("*") * mean + 1)).alias(f"{name}_share"))


def next_hour_by_series(counts: DataFrame, key: str, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Features and ``expected_volume`` of every series for the hour after the last one with orders.

    ``counts`` has ``key``, ``hour_start`` and ``orders``, one row for each hour
    in which the series has any; it is read several times, so it should be stored.
    A series starts with its first order, and hours without orders count 0.  Lags
    and rolling statistics are null where the series is shorter.  An empty input
    gives an empty result.
    """
    hourly = counts.select(key, _hour_number("hour_start").alias("hour"), "orders")
    first, last = hourly.agg(F.min("hour"), F.max("hour")).first()
    first, last = first or 0, last or 0
    spark, ahead = counts.sparkSession, last + 1
    weight = lambda hour: F.pow(F.lit(0.5), (F.lit(last) - hour) / (24.0 * half_life_days))

    # One row for each hour of the calendar, the coming one included: small whatever the number of orders.
    calendar = (spark.range(first, ahead + 1).withColumnRenamed("id", "hour")
                .withColumns({"time": F.col("hour") % 24, "day": F.floor(F.col("hour") / 24) % 7}))
    past = (calendar.where(F.col("hour") <= last)
            .join(hourly.groupBy("hour").agg(F.sum("orders").alias("orders")), "hour", "left").fillna(0, ["orders"]))
    # An hour of the day or a day of the week that never came before counts as an average one.
    share = F.coalesce("time_share", F.lit(1.0)) * F.coalesce("day_share", F.lit(1.0))
    rhythm = (calendar.join(_shares(past, F.col("time"), "time"), "time", "left")
              .join(_shares(past, F.col("day"), "day"), "day", "left").select("hour", share.alias("share")))
    since = Window.orderBy(F.desc("hour"))
    exposure = rhythm.where(F.col("hour") <= last).select(
        F.col("hour").alias("first_hour"), F.sum(weight(F.col("hour")) * F.col("share")).over(since).alias("exposure"))
    coming = rhythm.where(F.col("hour") == ahead).select(F.col("share").alias("coming_share"))

    recent = [F.sum(F.when(F.col("hour") == ahead - k, F.col("orders")).otherwise(0)).cast("double").alias(f"back_{k}")
              for k in range(1, 7)]
    series = hourly.groupBy(key).agg(
        F.min("hour").alias("first_hour"), F.sum(weight(F.col("hour")) * F.col("orders")).alias("weighted"), *recent)
    length = F.lit(ahead) - F.col("first_hour")
    back = [F.col(f"back_{k}") for k in range(1, 7)]
    mean = lambda n: sum(back[1:n], back[0]) / n
    spread = F.sqrt(sum(((b - mean(6)) * (b - mean(6)) for b in back[1:]), (back[0] - mean(6)) * (back[0] - mean(6))) / 5)
    # `coming` is a single row.
    return series.join(exposure, "first_hour").join(F.broadcast(coming)).select(
        key, F.timestamp_seconds(F.lit(ahead * 3600)).alias("hour_start"),
        *[F.when(length >= k, back[k - 1]).alias(f"lag_{k}h") for k in (1, 2, 3)],
        F.when(length >= 3, mean(3)).alias("rolling_mean_3h"), F.when(length >= 6, mean(6)).alias("rolling_mean_6h"),
        F.when(length >= 6, spread).alias("rolling_std_6h"),
        (F.col("weighted") / F.col("exposure") * F.col("coming_share")).alias("expected_volume"))
