"""The refresh job and table publishing.

A refresh ingests new landing lines into bronze, rebuilds silver with its
expectation counts observed during the write, rebuilds both gold tables from
the written silver, switches readers to all of them at once, and records the
run, its row and quality counts and its lineage in the operational tables.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.sql import CLEANSE_BRONZE_SQL, register_sql_functions
from ledgerline.functions.time import utc_day
from ledgerline.operators import gold, quality, silver
from ledgerline.session import ensure_utc, path_exists, remove_folder, scratch_path
from ledgerline.sources import catalog
from ledgerline.sources.bronze import BronzeTable, StagedBatch
from ledgerline.sources.landing import ingest_landed_lines
from ledgerline.sources.tables import ORDER_FIELDS, read_table, table_path

LAYER_TABLES = {
    "raw_orders": ("bronze", "Order events as ingested from the landing zone"),
    "clean_orders": ("silver", "Deduplicated, validated and enriched orders"),
    "hourly_order_metrics": ("gold", "Valid orders, revenue and mean discount per UTC hour"),
    "category_summary": ("gold", "Lifetime orders, revenue and mean quality per clean category"),
}


def publish_layers(spark: SparkSession, bronze: DataFrame, database: str) -> DataFrame:
    """Save the four layer tables with comments and quality tags; report them as read back.

    Each layer is built from the one before as written, so each is computed once.
    """
    def publish(name: str, df: DataFrame) -> DataFrame:
        quality, comment = LAYER_TABLES[name]
        return spark.table(catalog.publish(df, f"{database}.{name}", comment=comment, quality=quality))

    stored = publish("raw_orders", bronze)
    clean = publish("clean_orders", silver.clean_orders(stored, deduplicate=silver.deduplicate_whole_orders))
    publish("hourly_order_metrics", gold.hourly_order_metrics(clean))
    publish("category_summary", gold.category_summary(clean))
    out = None
    for name in LAYER_TABLES:
        comment, quality = catalog.table_description(spark, f"{database}.{name}")
        one = spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(quality).alias("quality"), "row_count",
            F.lit(comment).alias("comment"))
        out = one if out is None else out.unionByName(one)
    return out


def run_publish_layer_tables(spark, root, database: str | None = None):
    """Publish the layer tables in ``database``; tables that it holds already keep their comments and tags."""
    ensure_utc(spark)
    return publish_layers(spark, read_table(spark, root, "order_events"), catalog.scratch_database(spark, database))


def run_sql_cleansing_functions(spark, root):
    """Register the cleansing functions and apply them to bronze in SQL."""
    ensure_utc(spark)
    register_sql_functions(spark)
    view = f"order_events_{uuid.uuid4().hex[:8]}"
    read_table(spark, root, "order_events").createOrReplaceTempView(view)
    return spark.sql(CLEANSE_BRONZE_SQL.format(view=view))


# Timestamps keep microseconds and an offset, so a round trip is exact.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_orders_json(bronze: DataFrame, path: str) -> DataFrame:
    """Write the order fields as JSON-lines files, replacing the folder; read them back."""
    fields = [c for c in ORDER_FIELDS if c in bronze.columns]
    schema = bronze.select(*fields).schema
    bronze.select(*fields).write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
    return (bronze.sparkSession.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST").json(path))


def run_export_orders_json(spark, root, path: str | None = None):
    ensure_utc(spark)
    return export_orders_json(read_table(spark, root, "order_events"), path or scratch_path(spark, "orders-json"))


def run_expectation_metrics(spark, root, silver_path: str | None = None):
    """Write silver while counting every measured rule on the deduplicated rows."""
    ensure_utc(spark)
    clean, obs = silver.clean_orders_observed(read_table(spark, root, "order_events"), silver.MEASURED_RULES)
    clean.write.mode("overwrite").parquet(silver_path or scratch_path(spark, "silver"))
    rows = silver.observed_counts(obs, silver.MEASURED_RULES)
    return spark.createDataFrame(rows, "expectation string, passed bigint, failed bigint")


# The pipeline a refresh runs for: the main order pipeline's catalog.
MAIN_CATALOG = "main_orders"

EVENTS = ("event_id bigint, update_id string, table_name string, event_type string, event_time timestamp, "
          "details string")
EDGES = "edge_id bigint, source_table string, target_table string, pipeline_id string, recorded_at timestamp"
RUNS = ("update_id string, pipeline_id string, state string, creation_time timestamp, full_refresh boolean, "
        "cause string")
# Each table a refresh writes, with the table it is made from.
REFRESHED = {
    "bronze.raw_orders": "raw.orders_files",
    "silver.clean_orders": "bronze.raw_orders",
    "gold.hourly_order_metrics": "silver.clean_orders",
    "gold.category_summary": "silver.clean_orders",
}


def _details(rows: int, counts=None) -> str:
    """Details of a progress event; ``counts`` are the expectation counts of the silver table."""
    progress = {"status": "COMPLETED", "metrics": {"num_output_rows": rows}}
    if counts is not None:
        progress["data_quality"] = {"dropped_records": [
            {"name": n, "dataset": "clean_orders", "passed_records": p, "failed_records": f} for n, p, f in counts]}
    return json.dumps({"flow_progress": progress})


def recorded(spark: SparkSession, root: str, name: str, work: str | None = None) -> DataFrame:
    """An operational table of the data folder, with the records that refreshes in ``work`` added to it."""
    given = read_table(spark, root, name)
    if work is None or not path_exists(spark, f"{work}/{name}"):
        return given
    return given.unionByName(spark.read.parquet(f"{work}/{name}"), allowMissingColumns=True)


def _record(spark: SparkSession, root: str, work: str, name: str, id_column: str, rows: list[tuple], schema: str) -> None:
    """Append records with ids above those of the data folder and of all earlier runs."""
    first = (recorded(spark, root, name, work).agg(F.max(id_column)).first()[0] or 0) + 1
    spark.createDataFrame([(first + i, *row) for i, row in enumerate(rows)], schema) \
        .write.mode("append").parquet(f"{work}/{name}")


def bronze_table(spark: SparkSession, root: str, work: str) -> BronzeTable:
    """The bronze table of the refreshes in ``work``; it starts as ``order_events``."""
    return BronzeTable(spark, f"{work}/bronze", table_path(root, "order_events"))


def read_layer(spark: SparkSession, root: str, work: str, name: str) -> DataFrame:
    """``raw_orders``, ``clean_orders`` or a gold table as of the last refresh that ended."""
    bronze = bronze_table(spark, root, work)
    return bronze.read() if name == "raw_orders" else spark.read.parquet(f"{bronze.layers()}/{name}")


def write_silver(bronze: BronzeTable, lines: DataFrame, update_id: str, folder: str,
                 full_refresh: bool = False) -> tuple[StagedBatch, list[tuple[str, int, int]]]:
    """The first half of a refresh: new bronze rows and the silver table that they give, in new folders.

    Returns the staged rows and the expectation counts of silver. Readers see
    neither until the batch is committed, so a run that ends here changes nothing.
    """
    fresh = lines if full_refresh else lines.join(bronze.files(), "file_path", "left_anti")
    staged = bronze.stage(ingest_landed_lines(fresh, bronze.schema()), fresh.select("file_path").distinct(),
                          update_id, restarts=full_refresh)
    clean, obs = silver.clean_orders_observed(bronze.read(staged), silver.SILVER_RULES)
    clean.write.parquet(f"{folder}/clean_orders")
    return staged, silver.observed_counts(obs, silver.SILVER_RULES)


def refresh_order_tables(spark: SparkSession, root: str, work: str, full_refresh: bool = False,
                         landing_lines: DataFrame | None = None, pipeline_id: str | None = None) -> str:
    """One refresh run; returns its update_id.

    The rows of landing files that the bronze table does not hold yet, silver and
    both gold tables are written to new folders.  A single log entry then makes
    them the current tables, so readers see all four change at once, and a run
    stopped before that leaves the old ones and its files to the next run.  A
    full refresh re-reads every file.  Fields that landing files add stay columns
    of bronze and silver.

    The run, the row counts of its tables with the expectation counts of silver,
    and its lineage are appended to ``flow_runs``, ``run_events`` and
    ``table_edges`` in ``work``; :func:`recorded` reads them with the given ones.
    ``landing_lines`` defaults to the ``order_drops`` table, ``pipeline_id`` to the
    first pipeline of the main catalog.
    """
    ensure_utc(spark)
    update_id = str(uuid.uuid4())
    flows = read_table(spark, root, "flows")
    chosen = F.col("catalog") == MAIN_CATALOG if pipeline_id is None else F.col("pipeline_id") == pipeline_id
    pipeline_id, catalog_name = flows.filter(chosen).agg(
        F.min("pipeline_id"), F.min_by("catalog", "pipeline_id")).first()
    started = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    state = "FAILED"
    try:
        bronze = bronze_table(spark, root, work)
        lines = landing_lines if landing_lines is not None else read_table(spark, root, "order_drops")
        folder = f"{work}/runs/{update_id}"
        staged, counts = write_silver(bronze, lines, update_id, folder, full_refresh)
        written = spark.read.parquet(f"{folder}/clean_orders")
        gold.hourly_order_metrics(written).write.parquet(f"{folder}/hourly_order_metrics")
        gold.category_summary(written).write.parquet(f"{folder}/category_summary")
        now = dt.datetime.now(dt.timezone.utc)
        rows = {name: spark.read.parquet(staged.rows if name == "bronze.raw_orders" else f"{folder}/{name.split('.')[1]}")
                .count() for name in REFRESHED}
        _record(spark, root, work, "run_events", "event_id", [
            (update_id, f"{catalog_name}.{name}", "flow_progress", now,
             _details(n, counts if name == "silver.clean_orders" else None)) for name, n in rows.items()], EVENTS)
        _record(spark, root, work, "table_edges", "edge_id", [
            (f"{'landing' if source.startswith('raw.') else catalog_name}.{source}", f"{catalog_name}.{name}",
             pipeline_id, now) for name, source in REFRESHED.items()], EDGES)
        bronze.commit(staged, layers=folder)
        state = "COMPLETED"
    finally:
        spark.createDataFrame([(update_id, pipeline_id, state, started, bool(full_refresh), "API_CALL")], RUNS) \
            .write.mode("append").parquet(f"{work}/flow_runs")
    return update_id


def run_refresh_order_tables(spark, root, work: str | None = None, full_refresh: bool = False):
    work = work or scratch_path(spark, "refresh")
    refresh_order_tables(spark, root, work, full_refresh)
    return read_layer(spark, root, work, "hourly_order_metrics").select(*gold.GOLD_HOURLY_COLUMNS)


def refresh_report(spark: SparkSession, root: str, work: str, update_id: str) -> DataFrame:
    """What one run recorded about each table it wrote: source, state, rows and expectation counts."""
    events = recorded(spark, root, "run_events", work).filter(F.col("update_id") == update_id)
    run = recorded(spark, root, "flow_runs", work).filter(F.col("update_id") == update_id)
    edges = recorded(spark, root, "table_edges", work).join(run.select("pipeline_id"), "pipeline_id", "left_semi")
    sources = edges.groupBy(F.lower("target_table").alias("table")).agg(
        F.lower(F.max_by("source_table", "edge_id")).alias("source"))
    checked = (quality.expectation_events(events).groupBy("event_id")
               .agg(F.sum("failed").alias("failed"), F.sum("passed").alias("passed")))
    own_name = lambda column: F.regexp_replace(column, r"^[^.]*\.", "")
    written = F.get_json_object("details", "$.flow_progress.metrics.num_output_rows").cast("bigint")
    return (events.filter("event_type = 'flow_progress'")
            .select("event_id", "update_id", F.lower("table_name").alias("table"), written.alias("output_rows"))
            .join(sources, "table", "left").join(checked, "event_id", "left")
            .join(run.select("update_id", F.col("state").alias("run_state")), "update_id")
            .select(own_name("table").alias("table_name"), own_name("source").alias("source_table"),
                    "run_state", "output_rows", "failed", "passed"))


def run_refresh_run_report(spark, root, work: str | None = None, pipeline_id: str | None = None):
    """Refresh the order tables once and report on the run from its own records."""
    work = work or scratch_path(spark, "refresh-report")
    return refresh_report(spark, root, work, refresh_order_tables(spark, root, work, pipeline_id=pipeline_id))


REPLAY = ("run_day date, new_files bigint, bronze_rows bigint, bronze_columns int, silver_rows bigint, "
          "gold_hours bigint, total_orders bigint, total_revenue double, failed bigint, passed bigint")


def run_daily_refresh_replay(spark, root, work: str | None = None):
    """Catch up on the landing files with one refresh for each day of arrival, and describe the tables after each.

    Silver and gold of a day are deleted once those of the next day have replaced them.
    """
    ensure_utc(spark)
    work = work or scratch_path(spark, "refresh-replay")
    drops = read_table(spark, root, "order_drops").withColumn("_day", utc_day("arrived_at").cast("date"))
    rows, taken, replaced = [], 0, None
    for day, in drops.select("_day").distinct().orderBy("_day").collect():
        update_id = refresh_order_tables(spark, root, work, landing_lines=drops.filter(F.col("_day") == day).drop("_day"))
        if replaced:
            remove_folder(spark, replaced)
        replaced = f"{work}/runs/{update_id}"
        bronze = bronze_table(spark, root, work)
        files = bronze.files().count()
        report = refresh_report(spark, root, work, update_id).filter("table_name = 'silver.clean_orders'").first()
        hours = read_layer(spark, root, work, "hourly_order_metrics").agg(
            F.count("*"), F.sum("total_orders"), F.sum("total_revenue")).first()
        rows.append((day, files - taken, bronze.read().count(), len(bronze.schema()), report.output_rows, *hours,
                     report.failed, report.passed))
        taken = files
    return spark.createDataFrame(rows, REPLAY)


# How many orders a layer table stands for; bronze also holds copies and broken lines.
ORDER_COUNTS = {"raw_orders": "CAST(NULL AS bigint)", "clean_orders": "count(*)",
                "hourly_order_metrics": "sum(total_orders)", "category_summary": "sum(lifetime_orders)"}


def layer_sizes(spark: SparkSession, root: str, work: str) -> list[tuple[str, int, int | None]]:
    """Name, rows and orders of the four layer tables, as readers see them now."""
    return [(name, *read_layer(spark, root, work, name).agg(F.count("*"), F.expr(orders)).first())
            for name, orders in ORDER_COUNTS.items()]


def run_interrupted_refresh_recovery(spark, root, work: str | None = None):
    """What readers see before a refresh, after one that died once silver was written, and after the next.

    The dead run leaves its files where they are and no record of its own. The
    next run takes up the landing files that it had read.
    """
    ensure_utc(spark)
    work = work or scratch_path(spark, "refresh-recovery")
    drops = read_table(spark, root, "order_drops")
    # A refresh without landing files publishes the tables of the stored orders.
    refresh_order_tables(spark, root, work, landing_lines=drops.limit(0))
    sizes = {"before": layer_sizes(spark, root, work)}
    dead = str(uuid.uuid4())
    write_silver(bronze_table(spark, root, work), drops, dead, f"{work}/runs/{dead}")
    sizes["interrupted"] = layer_sizes(spark, root, work)
    refresh_order_tables(spark, root, work)
    sizes["recovered"] = layer_sizes(spark, root, work)
    return spark.createDataFrame([(stage, *size) for stage, tables in sizes.items() for size in tables],
                                 "stage string, table_name string, row_count bigint, order_count bigint")
