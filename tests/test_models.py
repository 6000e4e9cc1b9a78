"""Isolation forest and forecaster invariants on a made-up hourly series."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.models import bundle, forecaster
from ledgerline.models.isolation_forest import fit_detector, fit_forest, score_forest
from ledgerline.operators import features as feat

FEATURES = feat.FEATURE_COLUMNS


def _series(spark, hours=720, spike_at=None):
    rng = random.Random(7)
    rows, t = [], dt.datetime(2024, 10, 7)
    for i in range(hours):
        base = 40 + 25 * math.sin(2 * math.pi * (i % 24) / 24) + (10 if (i // 24) % 7 >= 5 else 0)
        c = int(base + rng.gauss(0, 2))
        if spike_at is not None and i == spike_at:
            c *= 10
        rows.append((t, t + dt.timedelta(hours=1), c, float(c), 0.1))
        t += dt.timedelta(hours=1)
    gold = spark.createDataFrame(rows, "hour_start timestamp, hour_end timestamp, total_orders bigint, "
                                       "total_revenue double, avg_discount double")
    return feat.chronological_split(feat.hourly_features(gold))


def test_forest_scores_flags_and_spike(spark):
    split = _series(spark, spike_at=600).cache()
    train = split.filter("split = 'train'")
    det = fit_detector(train, FEATURES)
    scored = score_forest(det, split).cache()
    stats = scored.agg(F.min("anomaly_score"), F.max("anomaly_score")).first()
    assert -1.0 <= stats[0] and stats[1] < 0.0
    tr = scored.filter("split = 'train'").agg(F.avg(F.col("is_anomaly").cast("double"))).first()[0]
    assert tr <= 0.05
    plain = score_forest(det, _series(spark).cache())
    spike_hour = split.orderBy("hour_start").collect()[600 - 6].hour_start
    a = plain.filter(F.col("hour_start") == spike_hour).first().anomaly_score
    b = scored.filter(F.col("hour_start") == spike_hour).first().anomaly_score
    assert a == b  # the hour's own count is not a feature
    after = scored.filter(F.col("hour_start") == spike_hour + dt.timedelta(hours=1)).first().anomaly_score
    median = scored.approxQuantile("anomaly_score", [0.5], 0.0)[0]
    assert after < median


def test_forest_does_not_depend_on_partitioning(spark):
    train = _series(spark).filter("split = 'train'").cache()
    one = fit_forest(train.repartition(1), FEATURES).nodes
    many = fit_forest(train.repartition(7), FEATURES).nodes
    assert one.equals(many)


def test_detector_needs_two_rows(spark):
    train = _series(spark).limit(1)
    with pytest.raises(ValueError):
        fit_forest(train, FEATURES)


def test_forecaster_beats_mean_and_reloads(spark, tmp_path):
    split = _series(spark).cache()
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    models = bundle.VolumeModels(forecaster.fit_forecaster(train, FEATURES), fit_detector(train, FEATURES),
                                 bundle.feature_schema(split, FEATURES))
    pred = forecaster.predict_volume(models.forecaster, test)
    mean = train.agg(F.avg("total_orders")).first()[0]
    err = pred.agg(F.sqrt(F.avg((F.col("expected_volume") - F.col("total_orders")) ** 2)),
                   F.sqrt(F.avg((F.lit(mean) - F.col("total_orders")) ** 2))).first()
    assert err[0] < err[1]
    before = models.score(split).select("hour_start", "expected_volume", "anomaly_score").collect()
    path = str(tmp_path / "unit")
    bundle.save_models(models, path)
    loaded = bundle.load_models(spark, path)
    after = loaded.score(split.repartition(5)).select("hour_start", "expected_volume", "anomaly_score").collect()
    assert sorted(before) == sorted(after)
    with pytest.raises(ValueError):
        loaded.score(split.drop("lag_2h"))
    with pytest.raises(ValueError):
        forecaster.fit_forecaster(train.limit(0), FEATURES)


def test_tree_samples_are_full_and_repeatable(spark):
    from ledgerline.models.isolation_forest import tree_samples
    rows = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") % 97).cast("double").alias("x"))
    a = tree_samples(rows, ["x"], "k", n_trees=10, sample_size=16, seed=3)
    sizes = {r[0]: r[1] for r in a.groupBy("tree_id").count().collect()}
    assert sizes == {t: 16 for t in range(10)}
    b = tree_samples(rows.repartition(7), ["x"], "k", n_trees=10, sample_size=16, seed=3)
    assert a.select("tree_id", "k").exceptAll(b.select("tree_id", "k")).count() == 0


def test_threshold_flags_at_most_the_share(spark):
    from ledgerline.models.isolation_forest import training_threshold
    scores = spark.range(20000).select((-F.rand(5)).alias("anomaly_score"))
    thr = training_threshold(scores, 0.05)
    share = scores.agg(F.avg((F.col("anomaly_score") < thr).cast("double"))).first()[0]
    assert share <= 0.05


def test_few_training_rows_are_fitted_in_one_task(spark, monkeypatch):
    tasks = []

    class Recorder:
        def fit(self, rows):
            tasks.append((rows.rdd.getNumPartitions(), rows.count()))

    monkeypatch.setattr(forecaster, "forecaster_pipeline", lambda *settings: Recorder())
    rows = _series(spark, hours=100).repartition(20)
    forecaster.fit_forecaster(rows)
    monkeypatch.setattr(forecaster, "ROWS_PER_TASK", 40)
    forecaster.fit_forecaster(rows)
    assert tasks == [(1, 94), (3, 94)]
