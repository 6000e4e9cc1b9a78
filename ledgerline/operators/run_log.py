"""What the event log adds to the run history: ends, durations, recoveries and rows written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.running import running_totals
from ledgerline.functions.time import utc_day
from ledgerline.operators.lineage import table_name

END_STATES = ("COMPLETED", "FAILED", "CANCELED")


def _detail(path: str) -> Column:
    """The value at ``path`` of an event's ``details`` as a variant; null unless the whole text is JSON.

    The text is read as an array's element, because text after an object would be ignored.
    """
    return F.expr(f"try_variant_get(try_parse_json(concat('[', details, ']')), '$[0].{path}', 'variant')")


def _seconds(later: str, earlier: str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def run_ends(run_events: DataFrame) -> DataFrame:
    """``update_id``, ``end_state`` and ``finished_at`` of every run whose end was logged; the latest end counts."""
    state = _detail("update_progress.state").try_cast("string")
    ends = run_events.filter(F.col("event_type") == "update_progress").withColumn("end_state", state)
    return (ends.filter(F.col("end_state").isin(*END_STATES))
            .groupBy("update_id")
            .agg(F.max_by(F.struct("end_state", "event_time"), F.struct("event_time", "event_id")).alias("end"))
            .select("update_id", "end.end_state", F.col("end.event_time").alias("finished_at")))


def _medians(durations: DataFrame) -> DataFrame:
    """Exact median of ``duration_seconds`` per pipeline.

    Runs are counted by whole seconds first.  Only those of the second that
    holds the middle are ranked, so no pipeline is sorted whole.
    """
    runs = durations.withColumn("second", F.floor("duration_seconds"))
    seconds = runs.groupBy("pipeline_id", "second").agg(F.count(F.lit(1)).alias("n"))
    total = seconds.groupBy("pipeline_id").agg(F.sum("n").alias("total"))
    order = Window.partitionBy("pipeline_id").orderBy("second")
    middle = (seconds.withColumn("through", F.sum("n").over(order)).join(total, "pipeline_id")
              .withColumn("low", F.floor((F.col("total") + 1) / 2)).withColumn("high", F.floor(F.col("total") / 2) + 1)
              .filter("through >= low and through - n < high")
              .select("pipeline_id", "second", "low", "high", (F.col("through") - F.col("n")).alias("below")))
    rank = F.row_number().over(Window.partitionBy("pipeline_id", "second").orderBy("duration_seconds"))
    return (runs.join(middle, ["pipeline_id", "second"]).withColumn("place", F.col("below") + rank)
            .filter("place in (low, high)")
            .groupBy("pipeline_id").agg(F.avg("duration_seconds").alias("median_seconds")))


def run_durations(flow_runs: DataFrame, run_events: DataFrame) -> DataFrame:
    """Every run with its logged end, its duration, and the median duration of its pipeline's completed runs."""
    runs = (flow_runs.select("update_id", "pipeline_id", "creation_time").join(run_ends(run_events), "update_id", "left")
            .withColumn("duration_seconds", _seconds("finished_at", "creation_time")))
    usual = _medians(runs.filter(F.col("end_state") == "COMPLETED").select("pipeline_id", "duration_seconds"))
    return runs.join(usual, "pipeline_id", "left").select(
        "update_id", "pipeline_id", "creation_time", "end_state", "finished_at", "duration_seconds", "median_seconds")


def failure_recovery_times(flow_runs: DataFrame, run_events: DataFrame) -> DataFrame:
    """One row per outage: from a pipeline's first failed run to the end of its next completed one.

    The number of completed runs before a run is the same for all runs of an
    outage and for the one that ends it.
    """
    is_state = lambda state: F.coalesce(F.col("state") == state, F.lit(False))
    runs = flow_runs.select("update_id", "pipeline_id", "creation_time", "state", utc_day("creation_time").alias("day"))
    completed = is_state("COMPLETED").cast("long")
    numbered = running_totals(runs, ["pipeline_id"], "day", ["creation_time", "update_id"], {"through": completed})
    order = F.struct("creation_time", "update_id")
    outages = (numbered.groupBy("pipeline_id", (F.col("through") - completed).alias("outage"))
               .agg(F.min(F.when(is_state("FAILED"), order)).alias("failed"),
                    F.count_if(is_state("FAILED")).alias("failed_runs"),
                    F.max(F.when(is_state("COMPLETED"), F.col("update_id"))).alias("recovered_update_id"))
               .filter("failed_runs > 0"))
    ends = run_ends(run_events).select(F.col("update_id").alias("recovered_update_id"),
                                       F.col("finished_at").alias("recovered_at"))
    return (outages.join(ends, "recovered_update_id", "left")
            .select("pipeline_id", F.col("failed.update_id").alias("failed_update_id"),
                    F.col("failed.creation_time").alias("failed_at"), "failed_runs", "recovered_update_id", "recovered_at")
            .withColumn("hours_down", _seconds("recovered_at", "failed_at") / 3600))


def table_row_history(run_events: DataFrame, flow_runs: DataFrame) -> DataFrame:
    """Rows each run wrote to each table, beside those of the table's run just before.

    The run before is looked up within the day, and for a day's first run
    among the last runs of earlier days, so no window spans a table's whole history.
    """
    count = _detail("flow_progress.metrics.num_output_rows")
    written = (run_events.filter((F.col("event_type") == "flow_progress") & F.col("table_name").isNotNull())
               .select(table_name("table_name").alias("table_name"), "update_id", "event_time", "event_id", count.alias("v"))
               .filter(F.call_function("schema_of_variant", "v") == "BIGINT")
               .groupBy("table_name", "update_id")
               .agg(F.max_by(F.col("v").cast("long"), F.struct("event_time", "event_id")).alias("output_rows"))
               .join(flow_runs.select("update_id", "creation_time"), "update_id")
               .withColumn("day", utc_day("creation_time")))
    order = ["creation_time", "update_id"]
    last = written.groupBy("table_name", "day").agg(F.max_by("output_rows", F.struct(*order)).alias("last_rows"))
    days = last.select("table_name", "day", F.lag("last_rows").over(
        Window.partitionBy("table_name").orderBy("day")).alias("day_before"))
    in_day = F.lag("output_rows").over(Window.partitionBy("table_name", "day").orderBy(*order))
    return (written.withColumn("in_day", in_day).join(days, ["table_name", "day"])
            .withColumn("previous_rows", F.coalesce("in_day", "day_before"))
            .select("table_name", "update_id", "creation_time", "output_rows", "previous_rows",
                    (F.try_divide(F.col("output_rows").cast("double"), F.col("previous_rows").cast("double")) - 1)
                    .alias("change")))


def stale_table_age(table_edges: DataFrame, flow_runs: DataFrame, as_of) -> DataFrame:
    """Per gold table, the latest completed run of any pipeline that writes it, and the hours from it to ``as_of``."""
    edges = table_edges.select(table_name("source_table").alias("source"), table_name("target_table").alias("target"),
                               "pipeline_id").distinct()
    gold = (edges.select(F.col("source").alias("table_name")).union(edges.select("target")).distinct()
            .filter(F.col("table_name").rlike(r"^[^.]+\.gold\.[^.]+$")))
    instant = F.lit(as_of).cast("timestamp")
    latest = (flow_runs.filter((F.col("state") == "COMPLETED") & (F.col("creation_time") <= instant))
              .groupBy("pipeline_id").agg(F.max("creation_time").alias("completed")))
    written = (edges.select(F.col("target").alias("table_name"), "pipeline_id").distinct().join(latest, "pipeline_id")
               .groupBy("table_name").agg(F.max("completed").alias("last_completed")))
    return gold.join(written, "table_name", "left").withColumn(
        "age_hours", (F.unix_micros(instant) - F.unix_micros("last_completed")) / F.lit(3.6e9))
