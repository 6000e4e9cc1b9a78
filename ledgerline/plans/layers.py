"""Layer jobs that write their tables: silver with its expectation log, gold, quarantine.

Each job writes a named table (comment and quality tag kept across
overwrites) in a database under the shared checkpoint folder and returns the
table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import gold, silver
from ledgerline.session import ensure_utc, path_exists
from ledgerline.sources import catalog
from ledgerline.sources.tables import read_table
from ledgerline.plans.refresh import LAYER_TABLES

EXPECTATION_LOG = "expectation_log"


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "order_events")


def record_expectations(spark: SparkSession, database: str, table: str, counts) -> None:
    """Append one row per rule: table, rule, passed, failed, and when."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = spark.createDataFrame(
        [(table, rule, passed, failed, now) for rule, passed, failed in counts],
        "table_name string, expectation string, passed bigint, failed bigint, recorded_at timestamp")
    name = f"{database}.{EXPECTATION_LOG}"
    if spark.catalog.tableExists(name):
        rows.write.insertInto(name)
    else:
        rows.write.format("parquet").saveAsTable(name)


def write_silver(spark: SparkSession, bronze: DataFrame, database: str) -> str:
    """Write silver with valid_order_id counted during the write; log the counts."""
    clean, obs = silver.clean_orders_observed(bronze, silver.SILVER_RULES)
    name = f"{database}.clean_orders"
    quality, comment = LAYER_TABLES["clean_orders"]
    catalog.publish(clean, name, comment=comment, quality=quality)
    record_expectations(spark, database, "clean_orders", silver.observed_counts(obs, silver.SILVER_RULES))
    return name


def run_clean_orders(spark, root, database: str | None = None):
    """Silver job: writes the silver table and logs its expectation counts."""
    db = catalog.scratch_database(spark, database)
    return spark.table(write_silver(spark, _bronze(spark, root), db))


def _publish_gold(spark, df: DataFrame, db: str, table: str) -> DataFrame:
    quality, comment = LAYER_TABLES[table]
    return spark.table(catalog.publish(df, f"{db}.{table}", comment=comment, quality=quality))


def run_hourly_order_metrics(spark, root, database: str | None = None):
    """Gold job: writes the hourly table (five columns) and returns it."""
    db = catalog.scratch_database(spark, database)
    return _publish_gold(spark, gold.hourly_order_metrics(silver.clean_orders(_bronze(spark, root))),
                         db, "hourly_order_metrics")


def run_category_summary(spark, root, database: str | None = None):
    """Gold dimension job: overwrites the category table, keeping its comment and tag."""
    db = catalog.scratch_database(spark, database)
    return _publish_gold(spark, gold.category_summary(silver.clean_orders(_bronze(spark, root))),
                         db, "category_summary")


def run_validate_order_ids(spark, root, location: str | None = None, database: str | None = None):
    """Split deduplicated bronze into silver and quarantine in one pass; log counts per rule.

    Each row is routed by whether it fails a rule and written once into a
    folder partitioned by route, so the input is read and deduplicated once.
    """
    from ledgerline.session import scratch_path
    bronze = _bronze(spark, root)
    rules = silver.SILVER_RULES
    deduped, obs = silver.observe_expectations(silver.deduplicate_orders(bronze), rules)
    failed = F.array_compact(F.array(*[F.when(~silver.rule_holds(r), F.lit(n)) for n, r in rules.items()]))
    routed = (silver.add_clean_columns(deduped)
              .withColumn("_failed", failed)
              .withColumn("route", F.when(F.size("_failed") > 0, "quarantine").otherwise("silver")))
    path = location or scratch_path(spark, "validated")
    routed.write.mode("overwrite").partitionBy("route").parquet(path)
    db = catalog.scratch_database(spark, database)
    record_expectations(spark, db, "clean_orders", silver.observed_counts(obs, rules))
    quarantine = spark.read.parquet(f"{path}/route=quarantine") if path_exists(spark, f"{path}/route=quarantine") \
        else routed.limit(0).drop("route")
    return quarantine.select(*bronze.columns, F.explode("_failed").alias("rule"))
