"""Drift of the features sent for prediction from those the models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.running import running_totals


def feature_drift(training: DataFrame, requests: DataFrame, features) -> DataFrame:
    """One row per feature: counts, means, missing share and the greatest gap between the two distributions.

    ``requests`` may hold copies of a ``request_id``; each counts once.  Null
    and NaN are missing.  The gap (the Kolmogorov-Smirnov distance) compares
    the shares of values at most x, for values rounded to six decimals.
    """
    def long(rows: DataFrame, side: str) -> DataFrame:
        values = [F.struct(F.lit(f).alias("feature"), F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")).alias("value"))
                  for f in features]
        return rows.select(F.explode(F.array(*values)).alias("r")).select("r.*", F.lit(side).alias("side"))

    rows = long(training, "training").union(long(requests.dropDuplicates(["request_id"]), "request"))
    of = lambda side: F.col("side") == side
    counted = lambda side: F.count(F.when(of(side), F.col("value")))
    mean = lambda side: F.avg(F.when(of(side), F.col("value")))
    summary = rows.groupBy("feature").agg(
        counted("training").alias("training_values"), counted("request").alias("request_values"),
        F.try_divide(F.count_if(of("request") & F.col("value").isNull()).cast("double"),
                     F.count_if(of("request")).cast("double")).alias("missing_share"),
        mean("training").alias("training_mean"), mean("request").alias("request_mean"))
    steps = (rows.filter("value is not null").groupBy("feature", F.round("value", 6).alias("value"))
             .agg(F.count_if(of("training")).alias("t"), F.count_if(of("request")).alias("r"))
             .withColumn("whole", F.floor("value")))
    totals = running_totals(steps, ["feature"], "whole", ["value"], {"t_through": F.col("t"), "r_through": F.col("r")})
    gap = F.abs(F.try_divide(F.col("t_through").cast("double"), F.col("training_values").cast("double"))
                - F.try_divide(F.col("r_through").cast("double"), F.col("request_values").cast("double")))
    distance = totals.join(summary, "feature").groupBy("feature").agg(F.max(gap).alias("distance"))
    names = requests.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (names.join(summary, "feature", "left").join(distance, "feature", "left")
            .na.fill(0, ["training_values", "request_values"])
            .select("feature", "training_values", "request_values", "missing_share", "training_mean", "request_mean", "distance"))
