"""Promotion of retrained forecasters."""

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import forecasting


def test_the_better_model_is_promoted_and_both_stay(spark, small, tmp_path):
    registry = str(tmp_path / "registry")
    # Made-up hours with ten times the orders that the stored ones had, so the old model must lose.
    rows = forecasting.feature_rows(spark, small).withColumn("total_orders", F.col("total_orders") * 10 + 100)
    champion, challenger = forecasting.promote_volume_model(spark, small, rows, registry).orderBy("model").collect()[::-1]
    assert champion.model == "champion" and not champion.promoted and challenger.promoted
    assert challenger.rmse < champion.rmse
    days = rows.groupBy(F.to_date("hour_start").alias("day")).count().orderBy(F.desc("day")).collect()
    assert champion.test_rows == challenger.test_rows == sum(r["count"] for r in days[:3])
    assert challenger.train_rows == sum(r["count"] for r in days[3:])
    assert champion.train_rows == forecasting.split_rows(spark, small).where("split = 'train'").count()

    scores = lambda folder: forecasting.run_score_volume_anomalies(spark, small, folder).agg(
        F.avg("expected_volume")).first()[0]
    assert scores(registry) > 90 > scores(None)
    # The winner is now the champion. An equally good challenger doesn't replace it.
    again = {r.model: r for r in forecasting.promote_volume_model(spark, small, rows, registry).collect()}
    assert again["champion"].train_rows == challenger.train_rows
    assert again["champion"].rmse == pytest.approx(challenger.rmse) and again["champion"].promoted
    assert spark.read.parquet(f"{registry}/evaluations").count() == 4


def test_no_rows_to_learn_from(spark, small, tmp_path):
    rows = forecasting.feature_rows(spark, small)
    with pytest.raises(ValueError, match="refusing to train"):
        forecasting.promote_volume_model(spark, small, rows.limit(0), str(tmp_path / "registry"))
