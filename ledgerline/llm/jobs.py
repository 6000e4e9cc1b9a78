"""Corpus jobs: each applies one operator to its whole table under a data folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerline.llm import (
    code_search, fill_middle, html_text, line_dedup, mixing, nearest, packing, quality, resampling, simhash,
    token_files, toxicity, url_filter)
from ledgerline.session import scratch_path
from ledgerline.sources.tables import read_table

# Share of tokens wanted from each domain: a language's sound prose, or noise in any language.
DOMAIN_WEIGHTS = {"en": 0.52, "de": 0.16, "fr": 0.16, "es": 0.12, "noise": 0.04}
# Site rules of the crawl, as host/path; the longest that fits a URL decides.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
NEAR_DUPLICATE_WORDS = 4
NEAR_DUPLICATE_BITS = 4
# Tokenizer of the training runs, a file in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def domain_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labelled table of domains: a good document's language, ``noise`` for a poor one."""
    documents = read_table(spark, root, "documents").select("doc_id", "lang")
    return read_table(spark, root, "labels").where("quality is not null").join(documents, "doc_id").select(
        "doc_id", F.when(F.col("quality") == 1, F.col("lang")).otherwise("noise").alias("domain"))


def toxicity_model(spark: SparkSession, root: str) -> tuple[toxicity.WordConvolution, DataFrame]:
    """The classifier trained on four fifths of the labelled documents, and its outputs; the other fifth measures it."""
    labels = read_table(spark, root, "labels").where(~_held_out())
    return toxicity.train_toxicity_model(read_table(spark, root, "documents"), labels)


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def run_pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences packed from all documents."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(
        read_table(spark, root, "documents"), NEAR_DUPLICATE_WORDS, NEAR_DUPLICATE_BITS).drop("code")


def run_domain_mix(spark: SparkSession, root: str) -> DataFrame:
    """Domain posteriors, rate and copies of every document for the target mix."""
    return mixing.mix_documents(read_table(spark, root, "documents"), domain_labels(spark, root), DOMAIN_WEIGHTS)


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out of training."""
    model, outputs = toxicity_model(spark, root)
    scores = toxicity.score_toxicity(outputs, model)
    return scores.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents without lines that repeat or nearly repeat an earlier one."""
    return line_dedup.dedup_lines(read_table(spark, root, "documents"))


def run_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_main_text(read_table(spark, root, "pages"))


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def run_url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of every page."""
    return url_filter.filter_urls(read_table(spark, root, "pages"), URL_RULES)


def run_hamming_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth vector."""
    codes = code_search.sign_codes(read_table(spark, root, "embeddings"))
    return code_search.nearest_codes(codes, codes.where("vec_id % 20 = 0"))


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document."""
    documents = read_table(spark, root, "documents")
    return quality.score_quality(documents, quality.train_quality_model(documents, read_table(spark, root, "labels")))


def run_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of all documents in binary files, and each document's place and checksum read back from them.

    ``tokenizers`` is the folder of tokenizer files, by default that of the variable ``TOKENIZER_DIR``.
    """
    definition = Path(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text("utf-8")
    parts = token_files.write_token_files(
        read_table(spark, root, "documents"), definition, END_OF_DOCUMENT, scratch_path(spark, "token-files"))
    return token_files.read_token_files(parts).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def run_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle form and of the text restored from it."""
    moved = fill_middle.fill_in_middle(read_table(spark, root, "documents"))
    return moved.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored_text("text", "form"), 256).alias("restored_sha256"))


def run_importance_sample(spark: SparkSession, root: str) -> DataFrame:
    """A twentieth of the documents, drawn by their likeness to the benchmark texts; all documents with their scores."""
    drawn = resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
