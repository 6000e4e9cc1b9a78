"""Order jobs: silver, gold and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import gold, reports, silver
from ledgerline.session import ensure_utc
from ledgerline.sources.tables import read_table


def bronze_orders(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "order_events")


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_orders(bronze_orders(spark, root))


def gold_hourly(spark: SparkSession, root: str) -> DataFrame:
    return gold.hourly_order_metrics(silver_orders(spark, root))


def run_deduplicate_orders(spark, root):
    """Bronze rows deduplicated on (order_id, event_timestamp), earliest ingested kept."""
    return silver.deduplicate_orders(bronze_orders(spark, root))


def run_clean_orders(spark, root):
    """Silver orders over the whole bronze table."""
    return silver_orders(spark, root)


def run_validate_order_ids(spark, root):
    """Deduplicated rows that fail valid_order_id, tagged with the rule."""
    return silver.quarantined_orders(bronze_orders(spark, root))


def run_expectation_counts(spark, root):
    """Passed and failed counts of every measured rule over deduplicated bronze."""
    return silver.expectation_counts(silver.deduplicate_orders(bronze_orders(spark, root)),
                                     silver.MEASURED_RULES)


def run_hourly_order_metrics(spark, root):
    return gold_hourly(spark, root)


def run_category_summary(spark, root):
    return gold.category_summary(silver_orders(spark, root))


def run_daily_order_metrics(spark, root):
    return reports.daily_order_metrics(silver_orders(spark, root))


def run_hourly_metrics_by_category(spark, root):
    return reports.hourly_metrics_by(silver_orders(spark, root), ["category_clean"])


def run_hourly_metrics_by_device(spark, root):
    return reports.hourly_metrics_by(silver_orders(spark, root), ["device_type", "payment_method"],
                                     with_end=False)


def run_weekly_order_seasonality(spark, root):
    return reports.weekly_order_seasonality(gold_hourly(spark, root))


def run_top_products_by_revenue(spark, root):
    return reports.top_products_by_revenue(silver_orders(spark, root), k=10)


def run_customer_order_summary(spark, root):
    return reports.customer_order_summary(silver_orders(spark, root))


def run_ingestion_lateness_by_day(spark, root):
    return reports.ingestion_lateness_by_day(bronze_orders(spark, root))


def run_approx_ingestion_lag_quantiles(spark, root):
    return reports.approx_ingestion_lag_quantiles(bronze_orders(spark, root))


def run_approx_distinct_customers_per_day(spark, root):
    return reports.approx_distinct_customers_per_day(silver_orders(spark, root))


def run_approx_revenue_quantiles_by_category(spark, root):
    return reports.approx_revenue_quantiles_by_category(silver_orders(spark, root))


def run_duplicate_order_report(spark, root):
    return reports.duplicate_order_report(bronze_orders(spark, root))


def run_gold_silver_reconciliation(spark, root):
    return reports.gold_silver_reconciliation(silver_orders(spark, root))


def run_normalize_categories(spark, root):
    return reports.category_spellings(bronze_orders(spark, root))


def run_mask_customer_ids(spark, root):
    return reports.customer_id_masks(bronze_orders(spark, root))


def run_order_quality_scores(spark, root):
    return reports.order_quality_scores(bronze_orders(spark, root))


def run_rescued_field_counts(spark, root):
    return reports.rescued_field_counts(bronze_orders(spark, root))


def run_order_outage_hours(spark, root):
    """Stretches of hours without any order inside the gold history."""
    return reports.order_outage_hours(gold_hourly(spark, root))


def run_category_hourly_share(spark, root):
    """Each clean category's share of hourly valid orders."""
    return reports.category_hourly_share(silver_orders(spark, root))


# End of the order history in bronze, from which the recent-hours report looks back.
DEFAULT_AS_OF = "2024-12-24 00:00:00"


def run_recent_hourly_metrics(spark, root, as_of: str = DEFAULT_AS_OF, n_hours: int = 24):
    return gold.recent_hourly_metrics(gold_hourly(spark, root), as_of=as_of, n_hours=n_hours)


def run_layer_row_counts(spark, root):
    """Row counts of bronze, silver and both gold tables from two passes.

    Gold has one hourly row per UTC hour holding a timed silver row and one
    category row per clean category, so both counts are distinct counts in
    the same aggregate that counts silver.
    """
    from pyspark.sql import functions as F
    from ledgerline.functions.time import hour_start
    bronze = bronze_orders(spark, root)
    clean = silver.clean_orders(bronze)
    silver_counts = clean.agg(
        F.count(F.lit(1)).alias("clean_orders"),
        F.countDistinct(hour_start("event_timestamp")).alias("hourly_order_metrics"),
        F.countDistinct("category_clean").alias("category_summary"))
    layers = F.array(*[F.struct(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                                F.col(name).cast("bigint").alias("row_count"))
                       for layer, name in (("silver", "clean_orders"), ("gold", "hourly_order_metrics"),
                                           ("gold", "category_summary"))])
    raw = bronze.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("bronze").alias("layer"), F.lit("raw_orders").alias("table_name"), "row_count")
    return raw.unionByName(silver_counts.select(F.explode(layers).alias("r")).select("r.*"))
