"""Pipeline run history: health, last success, state counts and failure streaks.

Latest-run lookups are ``max_by`` aggregates keyed by pipeline, which are
partially aggregated per task, so a pipeline with a large share of all runs
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _run_order():
    """Runs are ordered by creation time, then update id in string order."""
    return F.struct(F.col("creation_time"), F.col("update_id"))


def latest_runs(flow_runs: DataFrame) -> DataFrame:
    """Per pipeline, its latest run of any state: pipeline_id, run struct."""
    return flow_runs.groupBy("pipeline_id").agg(
        F.max_by(F.struct("update_id", "state", "creation_time"), _run_order()).alias("latest"))


def flow_health(flows: DataFrame, flow_runs: DataFrame, pipeline_id: str | None = None) -> DataFrame:
    """Each pipeline's state with the state and time of its latest run."""
    if pipeline_id is not None:
        flows = flows.filter(F.col("pipeline_id") == pipeline_id)
        flow_runs = flow_runs.filter(F.col("pipeline_id") == pipeline_id)
    latest = latest_runs(flow_runs)
    return (flows.join(latest, "pipeline_id", "left")
            .select("pipeline_id", "pipeline_name",
                    F.coalesce("state", F.lit("UNKNOWN")).alias("state"),
                    F.when(F.col("latest").isNull(), F.lit("NO_RUNS"))
                    .otherwise(F.coalesce("latest.state", F.lit("UNKNOWN"))).alias("last_update_state"),
                    F.col("latest.creation_time").alias("last_update_time")))


def last_successful_run(flows: DataFrame, flow_runs: DataFrame) -> DataFrame:
    """Each pipeline's most recent COMPLETED run and how many runs came after it."""
    last_ok = (flow_runs.filter(F.col("state") == "COMPLETED")
               .groupBy("pipeline_id")
               .agg(F.max_by(F.struct("update_id", "creation_time"), _run_order()).alias("ok")))
    after = F.col("ok").isNull() | (_run_order() > F.struct(F.col("ok.creation_time"), F.col("ok.update_id")))
    since = (flow_runs.join(last_ok, "pipeline_id", "left")
             .groupBy("pipeline_id")
             .agg(F.first("ok", ignorenulls=True).alias("ok"), F.count_if(after).alias("runs_since")))
    return (flows.join(since, "pipeline_id", "left")
            .select("pipeline_id", "pipeline_name",
                    F.col("ok.update_id").alias("last_success_update_id"),
                    F.col("ok.creation_time").alias("last_success_time"),
                    F.coalesce("runs_since", F.lit(0)).cast("bigint").alias("runs_since")))


def run_state_counts(flow_runs: DataFrame, flows: DataFrame) -> DataFrame:
    """Runs per pipeline and state (null state as UNKNOWN), flagged by whether the pipeline is known."""
    counts = (flow_runs.groupBy("pipeline_id", F.coalesce("state", F.lit("UNKNOWN")).alias("state"))
              .agg(F.count(F.lit(1)).alias("runs")))
    known = flows.select("pipeline_id", F.lit(True).alias("known"))
    return (counts.join(known, "pipeline_id", "left")
            .select("pipeline_id", "state", "runs", F.coalesce("known", F.lit(False)).alias("known")))


def failed_run_streaks(flow_runs: DataFrame) -> DataFrame:
    """Current and longest streak of consecutive FAILED runs per pipeline.

    A failed run's streak is identified by the number of non-failed runs up
    to it: every run of one streak has the same count, and a run that ends a
    streak raises it.  That count is a prefix over UTC days (a window over one
    row per pipeline and day) plus a running count within the run's day
    (a window over one day's runs), so no window ever spans a pipeline's
    whole history, however many runs one pipeline has.  Streak lengths and
    starts are then plain aggregates.
    """
    from ledgerline.functions.time import utc_day
    runs = flow_runs.select("pipeline_id", "update_id", "creation_time",
                            F.coalesce(F.col("state") == "FAILED", F.lit(False)).alias("failed"),
                            utc_day("creation_time").alias("day"))
    ok = (~F.col("failed")).cast("long")
    in_day = (Window.partitionBy("pipeline_id", "day").orderBy("creation_time", "update_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    days = (runs.groupBy("pipeline_id", "day").agg(F.sum(ok).alias("day_ok"))
            .withColumn("ok_before", F.coalesce(F.sum("day_ok").over(
                Window.partitionBy("pipeline_id").orderBy("day")
                .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .select("pipeline_id", "day", "ok_before"))
    numbered = (runs.withColumn("ok_in_day", F.sum(ok).over(in_day))
                .join(days, ["pipeline_id", "day"])
                .withColumn("streak", F.col("ok_before") + F.col("ok_in_day")))
    streaks = (numbered.filter("failed")
               .groupBy("pipeline_id", "streak")
               .agg(F.count(F.lit(1)).cast("int").alias("length"), F.min("creation_time").alias("start")))
    last = numbered.groupBy("pipeline_id").agg(
        F.max_by(F.struct("failed", "streak"), F.struct("creation_time", "update_id")).alias("last"))
    best = streaks.groupBy("pipeline_id").agg(
        F.max_by(F.struct("length", "start"), F.struct(F.col("length"), -F.unix_micros("start"))).alias("best"))
    current = (last.filter("last.failed")
               .join(streaks, (last["pipeline_id"] == streaks["pipeline_id"])
                     & (F.col("last.streak") == streaks["streak"]))
               .select(last["pipeline_id"], F.col("length").alias("current")))
    return (last.select("pipeline_id")
            .join(best, "pipeline_id", "left")
            .join(current, "pipeline_id", "left")
            .select("pipeline_id",
                    F.coalesce("current", F.lit(0)).cast("int").alias("current_streak"),
                    F.coalesce("best.length", F.lit(0)).cast("int").alias("longest_streak"),
                    F.col("best.start").alias("longest_streak_start")))
