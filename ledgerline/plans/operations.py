"""Operational jobs over the run log, run history and lineage tables."""

from __future__ import annotations

from ledgerline.operators import lineage, quality, runs
from ledgerline.plans.refresh import recorded
from ledgerline.session import ensure_utc

# The silver table of the main order pipeline, the default subject of the
# expectation and lineage reports.
SILVER_TABLE = "main_orders.silver.clean_orders"


def _read(spark, root, name, work=None):
    """The table of the data folder, and the records of refreshes in ``work`` if given."""
    ensure_utc(spark)
    return recorded(spark, root, name, work)


def run_data_quality_report(spark, root, table: str = SILVER_TABLE, work: str | None = None):
    return quality.data_quality_report(_read(spark, root, "run_events", work), table)


def run_expectation_events(spark, root, table: str | None = None):
    return quality.expectation_events(_read(spark, root, "run_events"), table)


def run_expectation_report_per_run(spark, root, table: str = SILVER_TABLE):
    return quality.expectation_report_per_run(_read(spark, root, "run_events"),
                                              _read(spark, root, "flow_runs"), table)


def run_expectation_failure_trend(spark, root):
    return quality.expectation_failure_trend(_read(spark, root, "run_events"))


def run_flow_health(spark, root, pipeline_id: str | None = None, work: str | None = None):
    return runs.flow_health(_read(spark, root, "flows"), _read(spark, root, "flow_runs", work), pipeline_id)


def run_last_successful_run(spark, root):
    return runs.last_successful_run(_read(spark, root, "flows"), _read(spark, root, "flow_runs"))


def run_run_state_counts(spark, root):
    return runs.run_state_counts(_read(spark, root, "flow_runs"), _read(spark, root, "flows"))


def run_failed_run_streaks(spark, root):
    return runs.failed_run_streaks(_read(spark, root, "flow_runs"))


def run_table_lineage(spark, root, table: str = SILVER_TABLE, work: str | None = None):
    return lineage.table_lineage(_read(spark, root, "table_edges", work), table)


def run_lineage_closure(spark, root):
    return lineage.lineage_closure(_read(spark, root, "table_edges"))


def run_failed_run_impact(spark, root):
    return lineage.failed_run_impact(_read(spark, root, "flows"), _read(spark, root, "flow_runs"),
                                     _read(spark, root, "table_edges"))
