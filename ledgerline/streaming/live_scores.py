"""Hours of many series scored for anomalies while their orders stream in.

The stream keeps each series' hourly totals.  Every micro-batch appends the hours
it changed, marked with its number, and then the scores of all hours after the
last one that the models know.  Readers take the latest row of each hour, so a
late order corrects its own hour and the features of the hours after it, and a
batch that is replayed after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.models.bundle import VolumeModels
from ledgerline.operators import features as feat
from ledgerline.operators.reports import hourly_metrics_by
from ledgerline.streaming.layers import streaming_silver

SCORES = {"expected_volume": "double", "anomaly_score": "double", "is_anomaly": "boolean"}
SHOWN = ("hour_start", "total_orders", "lag_1h", "lag_2h", "lag_3h", "rolling_mean_3h", "rolling_mean_6h",
         "rolling_std_6h", *SCORES)


def _latest(stored: DataFrame, key: str) -> DataFrame:
    """Each hour of each series as the latest batch left it."""
    return (stored.groupBy(key, "hour_start").agg(F.max_by(F.struct(*stored.columns), "batch").alias("row"))
            .select("row.*").drop("batch"))


def score_series(rows: DataFrame, key: str, models: dict[str, VolumeModels]) -> DataFrame:
    """Feature ``rows`` with the scores of their own series' models; null for a series without any."""
    scored = rows.filter(F.col(key).isNull() | ~F.col(key).isin(list(models))).withColumns(
        {name: F.lit(None).cast(kind) for name, kind in SCORES.items()}).select(key, *SHOWN)
    for name, own in models.items():
        scored = scored.unionByName(own.score(rows.filter(F.col(key) == name)).select(key, *SHOWN))
    return scored


def _score_batch(key: str, models: dict[str, VolumeModels], known_until: int, work: str):
    def score(changed: DataFrame, number: int) -> None:
        spark, batch = changed.sparkSession, F.lit(number).alias("batch")
        changed.select("*", batch).write.mode("append").parquet(f"{work}/hours")
        # One row for each series and hour, however many orders they hold.
        hours = _latest(spark.read.parquet(f"{work}/hours"), key)
        live = feat.hourly_features(hours, keys=[key]).filter(F.unix_seconds("hour_start") > known_until).checkpoint()
        score_series(live, key, models).select("*", batch).write.mode("append").parquet(f"{work}/scores")
    return score


def start_scoring(bronze: DataFrame, key: str, models: dict[str, VolumeModels], known_until: int, work: str,
                  available_now: bool = True) -> StreamingQuery:
    """Score the hours of a bronze stream after ``known_until``, in seconds since 1970, for each value of ``key``."""
    writer = (hourly_metrics_by(streaming_silver(bronze), [key]).writeStream.outputMode("update")
              .option("checkpointLocation", f"{work}/checkpoint")
              .foreachBatch(_score_batch(key, models, known_until, work)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def live_scores(spark: SparkSession, key: str, work: str) -> DataFrame:
    """Every scored hour as it stands now."""
    return _latest(spark.read.parquet(f"{work}/scores"), key).select(key, *SHOWN)
