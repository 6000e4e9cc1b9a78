"""Incremental ingestion of landing JSON files into the bronze table.

The file source remembers every file path in the checkpoint, so each is taken
once across runs and a later upload under a known path is ignored.  A
micro-batch enters the bronze table whole, under its own number, so a batch
that is replayed after a stop adds nothing twice.

Unknown fields are looked for in the very lines of a batch, whatever the age of
their file.  The first one stops the stream: the stored schema gains the field
and the stream starts again on its checkpoint, with the batch that held it.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources import landing
from ledgerline.sources.bronze import BronzeTable

# The file source ignores files older than this relative to the newest one.  The
# horizon lies beyond any file time, so files dated 1970 are taken too.
MAX_FILE_AGE = "365000d"


class NewFields(Exception):
    """A batch held fields that the bronze table did not have; they are in its schema now."""


def landing_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines of all files under the landing folder, with the file they came from."""
    reader = (spark.readStream.format("text").option("maxFileAge", MAX_FILE_AGE)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(landing_path).select(F.col("_metadata.file_path").alias("file_path"),
                                            F.col("value").alias("line"))


def _take_batch(table: BronzeTable, source: str):
    def take(lines: DataFrame, number: int) -> None:
        batch = f"{source}#{number}"
        if batch in table.batches():
            return
        schema = table.schema()
        filled = landing.non_blank(lines)
        added = landing.added_fields(filled, schema)
        if added:
            table.widen(added)
            raise NewFields(", ".join(name for name, _ in added))
        parsed = landing.parse_order_lines(filled, landing.order_fields_schema(schema))
        table.commit(table.stage(landing.bronze_rows(parsed, schema), lines.select("file_path").distinct(), batch))
    return take


def start_ingestion(spark: SparkSession, landing_path: str, table: BronzeTable, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from the landing folder to the table; it fails at the first unknown field."""
    writer = (landing_stream(spark, landing_path, max_files_per_trigger).writeStream
              .foreachBatch(_take_batch(table, checkpoint)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def ingest(spark: SparkSession, landing_path: str, table: BronzeTable, checkpoint: str,
           max_files_per_trigger: int | None = None, available_now: bool = True) -> None:
    """Ingest all new files, or go on until the query is stopped; unknown fields restart the stream."""
    while True:
        known = table.schema()
        query = start_ingestion(spark, landing_path, table, checkpoint, max_files_per_trigger, available_now)
        try:
            query.awaitTermination()
            return
        except StreamingQueryException:
            if table.schema() == known:
                raise
