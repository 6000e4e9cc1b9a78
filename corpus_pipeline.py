"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, root), reads what the one before it wrote, and
returns all documents it keeps with the columns of ``documents``; the last one
returns the packed sequences. ``root`` is the folder of the input tables, from
which the stages with a classifier read their labelled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.llm import jobs, line_dedup, mixing, packing, simhash, toxicity
from ledgerline.llm.common import stripped
from ledgerline.session import scratch_path
from ledgerline.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    model, _ = jobs.toxicity_model(spark, root)
    return toxicity.drop_toxic(docs, model)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without repeated lines; one of which no line is left is a copy and goes."""
    cleaned = line_dedup.dedup_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.length(stripped("text")) == 0)
    return (cleaned.where(~emptied)
            .withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate component."""
    return simhash.drop_near_duplicates(docs, jobs.NEAR_DUPLICATE_WORDS, jobs.NEAR_DUPLICATE_BITS)


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or thinned out until their domains have the target weights."""
    mixed = mixing.mix_documents(docs, jobs.domain_labels(spark, root), jobs.DOMAIN_WEIGHTS)
    return mixing.apply_mix(docs, mixed)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences; copies of one document never share a sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("domain_mix", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared scratch folder and read again."""
    docs = read_table(spark, root, "documents")
    folder = scratch_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        result = stage(spark, docs, root)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs
