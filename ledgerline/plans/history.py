"""Jobs over the history of runs, orders, files and requests."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators import customers, drift, gold, order_history, repair, run_log, silver
from ledgerline.plans.forecasting import FEATURES, split_rows
from ledgerline.plans.refresh import publish_layers
from ledgerline.session import ensure_utc, scratch_path
from ledgerline.sources import catalog
from ledgerline.sources.tables import read_table


def _read(spark, root, name):
    ensure_utc(spark)
    return read_table(spark, root, name)


def run_run_durations(spark, root):
    return run_log.run_durations(_read(spark, root, "flow_runs"), _read(spark, root, "run_events"))


def run_failure_recovery_times(spark, root):
    return run_log.failure_recovery_times(_read(spark, root, "flow_runs"), _read(spark, root, "run_events"))


def run_table_row_history(spark, root):
    return run_log.table_row_history(_read(spark, root, "run_events"), _read(spark, root, "flow_runs"))


def run_stale_table_age(spark, root, as_of: str = "2025-01-01 00:00:00"):
    return run_log.stale_table_age(_read(spark, root, "table_edges"), _read(spark, root, "flow_runs"), as_of)


def run_daily_revenue_restatements(spark, root):
    return order_history.daily_revenue_restatements(_read(spark, root, "order_events"))


def run_weekly_customer_retention(spark, root):
    return order_history.weekly_customer_retention(_read(spark, root, "order_events"))


def run_file_reupload_changes(spark, root):
    return order_history.file_reupload_changes(_read(spark, root, "order_drops"))


def run_request_feature_drift(spark, root):
    """Drift of forecast requests from the training hours of the saved models."""
    requests = _read(spark, root, "forecast_requests")
    return drift.feature_drift(split_rows(spark, root).filter("split = 'train'"), requests, FEATURES)


def run_repair_rescued_prices(spark, root, work: str | None = None):
    """Write bronze with its rescued prices repaired, rebuild silver and both gold tables, report the hours changed."""
    work = work or scratch_path(spark, "repaired-prices")
    repair.repair_prices(_read(spark, root, "order_events")).write.parquet(f"{work}/order_events")
    bronze = spark.read.parquet(f"{work}/order_events")
    silver.clean_orders(bronze, deduplicate=silver.deduplicate_whole_orders).write.parquet(f"{work}/clean_orders")
    clean = spark.read.parquet(f"{work}/clean_orders")
    gold.hourly_order_metrics(clean.drop(repair.REPAIRED)).write.parquet(f"{work}/hourly_order_metrics")
    gold.category_summary(clean).write.parquet(f"{work}/category_summary")
    return repair.repaired_hours(clean, spark.read.parquet(f"{work}/hourly_order_metrics")).select(
        "hour_start", "repaired_orders", "added_revenue", F.col("total_revenue"))


def run_products_bought_together(spark, root, guest_id: str = "CUST_0"):
    return customers.products_bought_together(_read(spark, root, "order_events"), guest_id)


def run_forget_inactive_customers(spark, root, as_of: str = "2024-12-24 00:00:00", inactive_days: int = 14,
                                  database: str | None = None):
    """Bronze after erasing long-inactive customers from it and rebuilding silver and both gold tables.

    Overwriting the tables deletes the files that held the ids.
    """
    db = catalog.scratch_database(spark, database)
    publish_layers(spark, _read(spark, root, "order_events"), db)
    bronze = spark.table(f"{db}.raw_orders")
    # The rows are stored apart first, as they replace the table from which they are read.
    path = f"{scratch_path(spark, 'erased-orders')}/order_events"
    customers.forget_customers(bronze, customers.inactive_customers(bronze, as_of, inactive_days)).write.parquet(path)
    publish_layers(spark, spark.read.schema(bronze.schema).parquet(path), db)
    return spark.table(f"{db}.raw_orders")
