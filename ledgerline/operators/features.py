"""Forecasting features over hourly series, the time split and error metrics.

A series is the gold rows of one key (or the single global series), ordered
by hour.  Windows are partitioned by the series keys; the global series runs
in one partition, which is bounded by the number of hours (8,784 a year)
whatever the order volume.  Lags and rolling values count rows, not hours:
after an empty hour the previous row is the previous non-empty hour.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import utc_day_of_week, utc_hour_of_day

FEATURE_COLUMNS = ("hour_sin", "hour_cos", "is_weekend", "lag_1h", "lag_2h", "lag_3h",
                   "rolling_mean_3h", "rolling_mean_6h", "rolling_std_6h")
LAGS = (1, 2, 3)
ROLLING_MEANS = (3, 6)
ROLLING_STD = 6


def _series_window(keys) -> Window:
    w = Window.partitionBy(*keys) if keys else Window
    return w.orderBy("hour_start")


def _whole_series(keys) -> Window:
    w = Window.partitionBy(*keys) if keys else Window
    return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def calendar_features(df: DataFrame, ts: str = "hour_start") -> DataFrame:
    """UTC hour of day, weekday (Monday 0), weekend flag, and the cyclic hour."""
    hour = utc_hour_of_day(ts)
    angle = F.lit(2 * math.pi) * F.col("hour_of_day") / F.lit(24.0)
    return (df.withColumn("hour_of_day", hour)
            .withColumn("day_of_week", utc_day_of_week(ts))
            .withColumn("is_weekend", F.col("day_of_week").isin(5, 6).cast("int"))
            .withColumn("hour_sin", F.sin(angle))
            .withColumn("hour_cos", F.cos(angle)))


def lag_and_rolling_features(df: DataFrame, keys=(), value: str = "total_orders") -> DataFrame:
    """Lags 1-3 and the mean and sample deviation of the previous rows.

    Rolling values are null until their frame is full (the current row is
    excluded), because Spark would otherwise average a partial frame.
    """
    w = _series_window(list(keys))
    cols = {f"lag_{k}h": F.lag(value, k).over(w).cast("double") for k in LAGS}
    for k in ROLLING_MEANS:
        frame = w.rowsBetween(-k, -1)
        cols[f"rolling_mean_{k}h"] = F.when(F.count(value).over(frame) == k,
                                            F.avg(value).over(frame))
    frame = w.rowsBetween(-ROLLING_STD, -1)
    cols[f"rolling_std_{ROLLING_STD}h"] = F.when(F.count(value).over(frame) == ROLLING_STD,
                                                 F.stddev_samp(value).over(frame))
    return df.withColumns(cols)


def hourly_features(gold: DataFrame, keys=(), drop_incomplete: bool = True) -> DataFrame:
    """Gold columns plus calendar, cyclic-hour, lag and rolling features.

    With ``drop_incomplete`` every row holding a null in any column is
    removed: the first six rows of a series and hours with null revenue or
    discount.
    """
    keys = list(keys)
    base = gold.select(*keys, "hour_start", "hour_end", "total_orders", "total_revenue", "avg_discount")
    out = lag_and_rolling_features(calendar_features(base), keys)
    out = out.select(*keys, "hour_start", "hour_end", "total_orders", "total_revenue", "avg_discount",
                     "hour_of_day", "day_of_week", "is_weekend", "hour_sin", "hour_cos",
                     "lag_1h", "lag_2h", "lag_3h", "rolling_mean_3h", "rolling_mean_6h", "rolling_std_6h")
    return out.na.drop("any") if drop_incomplete else out


def chronological_split(features: DataFrame, fraction: float = 0.8, keys=()) -> DataFrame:
    """Number rows by time per series; the first floor(fraction * n) are train, the rest test."""
    keys = list(keys)
    w = _series_window(keys)
    n = F.count(F.lit(1)).over(_whole_series(keys))
    return (features.withColumn("position", F.row_number().over(w).cast("int"))
            .withColumn("split", F.when(F.col("position") <= F.floor(F.lit(fraction) * n), "train")
                        .otherwise("test")))


def regression_metrics(df: DataFrame, label: str = "total_orders", prediction: str = "lag_1h",
                       by=("split",)) -> DataFrame:
    """Rows, RMSE and MAE per group."""
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    return (df.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(F.abs(err)).alias("mae")))
