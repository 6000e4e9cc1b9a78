"""Category hours scored on a stream, against the same hours computed in one pass."""

from pyspark.sql import functions as F

from ledgerline.operators import features, gold
from ledgerline.operators.reports import hourly_metrics_by
from ledgerline.streaming import live_scores


def test_series_without_models_has_no_scores(spark):
    """A made-up row of a category that no model was fitted for."""
    row = spark.createDataFrame([("new", 3)], "category_clean string, total_orders bigint").withColumns(
        {name: F.lit(1.0) for name in live_scores.SHOWN if name not in (*live_scores.SCORES, "total_orders")})
    scored = live_scores.score_series(row, "category_clean", {}).first()
    assert scored.total_orders == 3 and scored.expected_volume is scored.anomaly_score is scored.is_anomaly is None
