"""Landing files judged while their orders stream into bronze and silver.

A row counts for its file when it brings a new (order_id, event_timestamp) pair:
one that neither the stored orders nor an earlier file holds.  Files may reach the
stream in any order.  If a file turns out to be earlier than the one that a pair
was counted for, the pair moves to it by a correction of +1 and -1, so the sums
are the same however the stream is cut into batches.

Each batch writes its silver rows, its counts and its pairs to a folder of its
own.  The log entry that adds the batch to bronze makes them count as well, so a
batch that is replayed after a stop counts nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import merge, silver
from ledgerline.sources import landing
from ledgerline.sources.bronze import BronzeTable

KEYS = list(silver.DEDUP_KEYS)
# Where a row stands in the order of all landed rows.
PLACE = ("arrived_at", "file_path", "line_no")
COUNTS = ("rows", "broken_rows", "rescued_rows", "failed", "passed")
COUNTED = "file_path string, arrived_at timestamp, " + ", ".join(f"{name} bigint" for name in COUNTS)
PAIRS = "order_id string, event_timestamp timestamp, arrived_at timestamp, file_path string"
EXPECTATIONS = "expectation string, passed bigint, failed bigint"


def _beside(rows: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
    """``rows`` joined with the ``pairs`` of the same keys; nulls match nulls."""
    others = pairs.withColumnsRenamed({key: f"other_{key}" for key in KEYS})
    same = F.lit(True)
    for key in KEYS:
        same = same & F.col(key).eqNullSafe(F.col(f"other_{key}"))
    return rows.join(others, same, how).drop(*[f"other_{key}" for key in KEYS])


def _written(table: BronzeTable, name: str, schema: str) -> DataFrame:
    """What all batches in the table wrote under this name."""
    folders = [f"{folder}/{name}" for folder in table.layer_folders()]
    return (table.spark.read.schema(schema).parquet(*folders) if folders
            else table.spark.createDataFrame([], schema))


def _file_counts(lines: DataFrame, parsed: DataFrame, won: DataFrame) -> DataFrame:
    """What a batch adds to the counts of each file, corrections of earlier batches included."""
    def counts(source: DataFrame, **given) -> DataFrame:
        return source.select("file_path", "arrived_at", *[
            given.get(name, F.lit(0)).cast("bigint").alias(name) for name in COUNTS])

    rescued = F.col(landing.RESCUE_COLUMN)
    broken = F.coalesce(F.get_json_object(rescued, f"$.{landing.RAW_LINE_KEY}").isNotNull(), F.lit(False))
    is_valid = silver.rule_holds(silver.SILVER_RULES["valid_order_id"])
    moved = won.where("holder is not null").select("order_id", "holder.*")
    changes = [
        counts(landing.first_upload_times(lines)),
        counts(parsed, rows=F.lit(1), broken_rows=broken, rescued_rows=rescued.isNotNull() & ~broken),
        counts(won, failed=~is_valid, passed=is_valid),
        counts(moved, failed=-(~is_valid).cast("int"), passed=-is_valid.cast("int")),
    ]
    every = changes[0]
    for change in changes[1:]:
        every = every.unionByName(change)
    return every.groupBy("file_path", "arrived_at").agg(*[F.sum(name).alias(name) for name in COUNTS])


def _take_batch(table: BronzeTable, known_pairs: DataFrame, source: str):
    def take(lines: DataFrame, number: int) -> None:
        batch = f"{source}#{number}"
        if batch in table.batches():
            return
        spark, folder = table.spark, f"{table.location}/judged/{uuid.uuid4().hex}"
        fresh = lines.join(table.files(), "file_path", "left_anti")
        landing.ingest_landed_lines(fresh, table.schema(), keep=PLACE).write.parquet(f"{folder}/parsed")
        parsed = spark.read.parquet(f"{folder}/parsed")

        order = Window.partitionBy(*KEYS).orderBy(*PLACE)
        first = parsed.withColumn("_nth", F.row_number().over(order)).where("_nth = 1").drop("_nth")
        held = _written(table, "pairs", PAIRS).groupBy(*KEYS).agg(
            F.min(F.struct("arrived_at", "file_path")).alias("holder"))
        new = _beside(first, merge.on_touched_days(known_pairs, parsed), "left_anti")
        _beside(new, held, "left").write.parquet(f"{folder}/first")
        first = spark.read.parquet(f"{folder}/first")

        won = first.where(F.col("holder").isNull() | (F.struct("arrived_at", "file_path") < F.col("holder")))
        won.select(*KEYS, "arrived_at", "file_path").write.parquet(f"{folder}/pairs")
        _file_counts(fresh, parsed, won).write.parquet(f"{folder}/counts")
        observed, seen = silver.observe_expectations(
            first.where("holder is null").drop("holder", *PLACE), silver.SILVER_RULES)
        silver.add_clean_columns(silver.expect_or_drop(observed, silver.SILVER_RULES)).write.parquet(f"{folder}/silver")
        spark.createDataFrame(silver.observed_counts(seen, silver.SILVER_RULES), EXPECTATIONS) \
            .write.parquet(f"{folder}/expectations")
        table.commit(table.stage(parsed.drop(*PLACE), fresh.select("file_path").distinct(), batch), layers=folder)
    return take


def judge_files(spark: SparkSession, lines_path: str, schema: T.StructType, table: BronzeTable,
                known_pairs: DataFrame, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Take all new landed lines into the table, and into silver, counting as they pass.

    ``lines_path`` is a folder of Parquet files with ``file_path``, ``line_no``,
    ``arrived_at`` and ``line``; all lines of a landing file lie in one of them.
    A file path is taken once: later uploads are ignored.  ``known_pairs`` are the
    key pairs of the orders stored before, kept by event day.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    (reader.parquet(lines_path).writeStream.foreachBatch(_take_batch(table, known_pairs, checkpoint))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def file_report(table: BronzeTable) -> DataFrame:
    """One row for each landing file: its rows, and how many were broken, rescued, known, failed and passed."""
    total = _written(table, "counts", COUNTED).groupBy("file_path").agg(
        F.min("arrived_at").alias("arrived_at"), *[F.sum(name).alias(name) for name in COUNTS])
    return total.select("file_path", "arrived_at", "rows", "broken_rows", "rescued_rows",
                        (F.col("rows") - F.col("failed") - F.col("passed")).alias("known_rows"), "failed", "passed")


def expectation_totals(table: BronzeTable) -> DataFrame:
    """Rows that passed and failed each expectation, counted while silver was written, over all batches."""
    return _written(table, "expectations", EXPECTATIONS).groupBy("expectation").agg(
        F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))
