"""Landing-zone jobs: schema inference and drift, rescue, and merges of new orders.

``order_drops`` is the landing zone as a table of lines; ``order_events`` is
bronze.  New orders are the drops parsed as ingestion parses them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import gold, merge, reports, silver
from ledgerline.session import checkpoint_root, ensure_utc, scratch_path
from ledgerline.sources import catalog, landing
from ledgerline.sources.bronze import BronzeTable
from ledgerline.sources.tables import read_table, table_path
from ledgerline.streaming import file_quality, ingest


def _bronze(spark, root) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "order_events")


def _drops(spark, root) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "order_drops")


def ingested_rows(spark: SparkSession, root: str, keep=()) -> DataFrame:
    """Bronze rows the landed files add, stamped with this run's clock."""
    return landing.ingest_landed_lines(_drops(spark, root), _bronze(spark, root).schema, keep=tuple(keep))


def ingested_once(spark: SparkSession, root: str, keep=()) -> DataFrame:
    """Ingested rows written once to the shared checkpoint folder, for jobs that
    read them several times; the clock is stamped once for all readers."""
    checkpoint_root(spark)
    return ingested_rows(spark, root, keep).checkpoint()


def save_schema_table(df: DataFrame, path: str) -> str:
    """Store a small schema description as JSON lines beside the checkpoint."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def run_infer_landing_schema(spark, root, schema_location: str | None = None):
    """Inferred types of the landed files' fields, saved beside the ingestion checkpoint."""
    inferred = landing.infer_landing_schema(_drops(spark, root))
    location = schema_location or scratch_path(spark, "landing-schema")
    path = save_schema_table(inferred, f"{location}/inferred")
    return spark.read.schema(inferred.schema).json(path)


def run_schema_drift_report(spark, root):
    return landing.schema_drift(_drops(spark, root), _bronze(spark, root).columns)


def schema_table(spark: SparkSession, schema: T.StructType, existing: int) -> DataFrame:
    """One row per column: ordinal, name, type, and whether it was added."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), i >= existing) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string, is_new boolean")


def run_evolve_bronze_schema(spark, root, location: str | None = None):
    """Bronze schema widened by fields first seen in landed files.

    It is stored with the bronze table at ``location``, so the next ingestion
    into that table starts with the new columns.
    """
    bronze = BronzeTable(spark, location or scratch_path(spark, "bronze-schema"), table_path(root, "order_events"))
    known = bronze.schema()
    wide = bronze.widen(landing.added_fields(landing.non_blank(_drops(spark, root)), known))
    return schema_table(spark, wide, len(known))


def run_ingest_order_files(spark, root, work: str | None = None):
    """Rows that the landing files add to bronze, ingested as a stream from their folder.

    Later uploads replace files that were taken already; the stream ignores them.
    """
    drops, work = _drops(spark, root), work or scratch_path(spark, "ingest")
    first = landing.first_uploads(drops)
    bronze = BronzeTable(spark, f"{work}/bronze", table_path(root, "order_events"))
    for uploads in (first, drops.join(landing.first_upload_times(drops), ["file_path", "arrived_at"], "left_anti")):
        landing.write_landing_files(uploads, f"{work}/landing")
        ingest.ingest(spark, f"{work}/landing", bronze, f"{work}/checkpoint")
    return bronze.read_appended()


def run_resume_order_ingestion(spark, root, work: str | None = None, files_at_once: int = 200):
    """The same rows from an ingestion that is stopped after its first batches and started again on its checkpoint."""
    work = work or scratch_path(spark, "resume")
    landing.write_landing_files(landing.first_uploads(_drops(spark, root)), f"{work}/landing")
    bronze = BronzeTable(spark, f"{work}/bronze", table_path(root, "order_events"))
    query = ingest.start_ingestion(spark, f"{work}/landing", bronze, f"{work}/checkpoint", files_at_once, False)
    while query.isActive and len(bronze.batches()) == 1:
        time.sleep(0.5)
    query.stop()
    for _ in range(2):  # the second run finds nothing new
        ingest.ingest(spark, f"{work}/landing", bronze, f"{work}/checkpoint")
    return bronze.read_appended()


def run_landing_file_quality(spark, root, work: str | None = None, files_at_once: int | None = None):
    """New, known, rescued and invalid rows of every landing file, counted while the files stream into silver.

    Later uploads arrive after a restart of the stream, which ignores them.
    """
    drops, work = _drops(spark, root), work or scratch_path(spark, "file-quality")
    bronze = BronzeTable(spark, f"{work}/bronze", table_path(root, "order_events"))
    known = merge.store_by_day(_bronze(spark, root).select(*silver.DEDUP_KEYS), f"{work}/known_pairs")
    later = drops.join(landing.first_upload_times(drops), ["file_path", "arrived_at"], "left_anti").select(drops.columns)
    for uploads in (landing.first_uploads(drops).select(drops.columns), later):
        uploads.repartition("file_path").write.mode("append").parquet(f"{work}/lines")
        file_quality.judge_files(spark, f"{work}/lines", drops.schema, bronze, known, f"{work}/checkpoint", files_at_once)
    return file_quality.file_report(bronze)


def run_rescue_malformed_lines(spark, root):
    return landing.rescued_lines(_drops(spark, root), _bronze(spark, root).schema)


def run_late_order_hour_corrections(spark, root):
    new = ingested_once(spark, root, keep=("arrived_at",))
    return merge.hour_corrections(_bronze(spark, root), new.drop("arrived_at"),
                                  new.select("event_timestamp", "arrived_at"))


def run_coupon_usage_by_day(spark, root):
    rows = merge.union_bronze(_bronze(spark, root), ingested_rows(spark, root))
    return reports.coupon_usage_by_day(silver.clean_orders(rows))


def run_incremental_hourly_refresh(spark, root, table_root: str | None = None):
    """Gold hourly table after merging only the hours new orders touch.

    The stored table is only appended to: the recomputed hours go in with the
    number of their run, and readers take each hour's row of the latest run.
    Files of other hours are not written again. Bronze is stored by event day,
    and the merge reads only the days of new orders.
    """
    folder = table_root or scratch_path(spark, "gold-hourly")
    bronze, path = merge.store_by_day(_bronze(spark, root), f"{folder}/raw_orders"), f"{folder}/hourly_order_metrics"
    merge.append_hours(gold.hourly_order_metrics(silver.clean_orders(bronze)), path, run=0)
    new = ingested_once(spark, root)
    merge.append_hours(merge.recompute_touched_hours(merge.on_touched_days(bronze, new), new), path, run=1)
    return merge.latest_hours(spark.read.parquet(path)).select(
        *gold.GOLD_HOURLY_COLUMNS, (F.col("run") == 1).alias("touched"))


def run_upsert_category_dimension(spark, root, database: str | None = None):
    """Category dimension after merging newly ingested orders into the stored table.

    Bronze is stored by event day, and the merge reads only the days of new orders.
    """
    bronze = merge.store_by_day(_bronze(spark, root), f"{scratch_path(spark, 'bronze-by-day')}/raw_orders")
    db = catalog.scratch_database(spark, database)
    name = f"{db}.category_summary"
    catalog.publish(gold.category_summary(silver.clean_orders(bronze)), name,
                    comment="Lifetime orders, revenue and quality per clean category", quality="gold")
    new = ingested_once(spark, root)
    # Checkpointing cuts the merged rows loose from the table they are about to replace.
    checkpoint_root(spark)
    merged = merge.merge_category_summary(spark.table(name), merge.new_silver_pairs(merge.on_touched_days(bronze, new), new),
                                          merge.touched_categories(new)).checkpoint()
    catalog.overwrite_keeping_metadata(merged.drop("updated"), name)
    flags = merged.select("category_clean", "updated")
    return spark.table(name).join(flags, "category_clean", "left").select(
        "category_clean", "lifetime_orders", "lifetime_revenue", "avg_data_quality",
        F.coalesce("updated", F.lit(False)).alias("updated"))
