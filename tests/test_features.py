"""Forecasting features, time split and metrics on a small made-up series."""

import datetime as dt
import math

import pytest

from ledgerline.operators import features as feat

H0 = dt.datetime(2025, 1, 6)  # a Monday


def _gold(spark, counts, gaps=()):
    rows, t = [], H0
    for i, c in enumerate(counts):
        if i in gaps:
            t += dt.timedelta(hours=1)
        rows.append((t, t + dt.timedelta(hours=1), c, float(c), 0.1))
        t += dt.timedelta(hours=1)
    return spark.createDataFrame(rows, "hour_start timestamp, hour_end timestamp, total_orders bigint, "
                                       "total_revenue double, avg_discount double")


def test_features_of_counts_one_to_ten(spark):
    out = feat.hourly_features(_gold(spark, list(range(1, 11)))).orderBy("hour_start").collect()
    assert len(out) == 4
    first = out[0]
    assert (first.lag_1h, first.lag_2h, first.lag_3h) == (6.0, 5.0, 4.0)
    assert first.rolling_mean_3h == 5.0 and first.rolling_mean_6h == 3.5
    assert first.rolling_std_6h == pytest.approx(1.870829, abs=1e-6)
    assert first.hour_of_day == 6 and first.day_of_week == 0 and first.is_weekend == 0
    assert first.hour_sin == pytest.approx(math.sin(2 * math.pi * 6 / 24))
    split = feat.chronological_split(feat.hourly_features(_gold(spark, list(range(1, 11))))).collect()
    assert sorted(r.split for r in split) == ["test", "train", "train", "train"]


def test_lags_count_rows_not_hours(spark):
    out = feat.hourly_features(_gold(spark, list(range(1, 9)), gaps={7})).orderBy("hour_start").collect()
    last = out[-1]
    assert last.lag_1h == 7.0 and last.hour_start == H0 + dt.timedelta(hours=8)


def test_short_series_has_no_rows(spark):
    assert feat.hourly_features(_gold(spark, [1, 2, 3, 4, 5, 6])).count() == 0


def test_regression_metrics(spark):
    df = spark.createDataFrame([("train", 1.0, 2.0), ("train", 3.0, 1.0), ("test", 5.0, 5.0)],
                               "split string, total_orders double, lag_1h double")
    got = {r.split: r for r in feat.regression_metrics(df).collect()}
    assert got["train"].rmse == pytest.approx(math.sqrt(2.5)) and got["train"].mae == 1.5
    assert got["test"].rmse == 0.0 and got["test"].rows == 1


def test_next_hour_features_equal_full_series_windows(spark):
    from pyspark.sql import functions as F
    from ledgerline.plans.forecasting import next_hour_features
    gold = _gold(spark, [5, 9, 2, 7, 11, 4, 8, 6, 3, 10], gaps={4})
    got = next_hour_features(gold).first()
    nxt = gold.agg(F.max("hour_start")).first()[0] + dt.timedelta(hours=1)
    full = gold.select("hour_start", "total_orders").unionByName(
        spark.createDataFrame([(nxt, None)], "hour_start timestamp, total_orders bigint"))
    want = (feat.lag_and_rolling_features(feat.calendar_features(full))
            .filter(F.col("hour_start") == nxt).first())
    assert got.hour_start == nxt
    for c in feat.FEATURE_COLUMNS:
        assert got[c] == pytest.approx(want[c]), c
