"""Next-hour forecasts of many series, on made-up counts and on the shop's products."""

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.demand import next_hour_by_series
from ledgerline.plans import forecasting
from ledgerline.sources.tables import read_table

START = dt.datetime(2024, 3, 4)
SCHEMA = "product_id string, hour_start timestamp, orders long"


def test_features_equal_loops_over_whole_series(spark):
    series = {"a": [2, 0, 0, 5, 1, 0, 3, 0, 4], "b": [1, 0], "c": [7], "d": [1, 0, 0, 0, 0, 0, 0]}
    end = START + dt.timedelta(hours=9)
    rows = [(key, end - dt.timedelta(hours=len(values) - i), n)
            for key, values in series.items() for i, n in enumerate(values) if n]
    got = {r.product_id: r for r in next_hour_by_series(spark.createDataFrame(rows, SCHEMA), "product_id").collect()}
    assert set(got) == set(series)
    for key, values in series.items():
        row, mean = got[key], lambda n: statistics.mean(values[-n:]) if len(values) >= n else None
        assert [row.lag_1h, row.lag_2h, row.lag_3h] == [values[-k] if len(values) >= k else None for k in (1, 2, 3)]
        assert row.rolling_mean_3h == pytest.approx(mean(3)) and row.rolling_mean_6h == pytest.approx(mean(6))
        assert row.rolling_std_6h == (pytest.approx(statistics.stdev(values[-6:])) if len(values) >= 6 else None)
        assert row.expected_volume > 0
    assert next_hour_by_series(spark.createDataFrame([], SCHEMA), "product_id").collect() == []


def test_a_daily_rhythm_is_shared_and_levels_are_own(spark):
    """Orders come at noon only, ten times as many for one product; the coming hour is a noon."""
    rows = [(key, START + dt.timedelta(days=d, hours=12), n) for d in range(28) for key, n in (("big", 10), ("small", 1))]
    rows.append(("late", START + dt.timedelta(days=28, hours=11), 1))
    got = {r.product_id: r.expected_volume for r in next_hour_by_series(
        spark.createDataFrame(rows, SCHEMA), "product_id").collect()}
    assert got["big"] == pytest.approx(10 * got["small"])
    assert 8 < got["big"] < 12


def test_product_forecasts_beat_their_means(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    got = forecasting.run_product_demand_forecasts(spark, root)
    total, coming = got.agg(F.sum("expected_volume"), F.max("hour_start")).first()
    orders = forecasting.product_hours(spark, root)
    spans = orders.groupBy("product_id").agg(F.sum("orders").alias("n"), F.min("hour_start").alias("first"))
    hours = (F.lit(coming).cast("long") - F.col("first").cast("long")) / 3600
    means = spans.agg(F.sum(F.col("n") / hours)).first()[0]
    known = read_table(spark, root, "order_drops").select(F.get_json_object("line", "$.event_timestamp").alias("t"),
                                                          F.get_json_object("line", "$.id").alias("id"))
    actual = known.where(F.date_trunc("hour", F.try_to_timestamp("t")) == F.lit(coming)).agg(F.countDistinct("id")).first()[0]
    assert got.count() == spans.count() and got.where("expected_volume is null or expected_volume < 0").count() == 0
    assert abs(total - actual) < abs(means - actual)
