"""Helpers shared by the corpus operators: stored intermediates and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerline.session import scratch_path

# Spark's setting that deletes a query's shuffle files as soon as the query ends.
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stripped(text) -> Column:
    """Text without white space at its ends, line ends included."""
    return F.btrim(text, F.lit(" \t\n\r\f\v"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read and not a
    recomputation, and later steps share the work.
    """
    return stored_in(df, scratch_path(df.sparkSession, purpose))


def stored_in(df: DataFrame, folder: str) -> DataFrame:
    """As :func:`stored`, in a scratch folder that the caller made and can remove once the rows are no longer needed.

    The shuffle files behind ``df`` go when it is written. Otherwise they would stay until the
    driver happens to collect its garbage, and those of all steps would pile up on disk.
    """
    spark, path = df.sparkSession, f"{folder}/data"
    before = spark.conf.get(_RELEASE_SHUFFLES, None)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_RELEASE_SHUFFLES)
        else:
            spark.conf.set(_RELEASE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def component_ids(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph, as distributed union-find.

    ``links`` has two long columns ``a`` and ``b``. Returns ``node`` and
    ``component``, the smallest node reachable, for every node that has a
    link and is not itself the smallest. Every pass hangs each node's
    neighbours under its smallest neighbour, first upwards and then
    downwards, until nothing moves; the number of passes grows with the
    logarithm of the longest chain. Minima are pre-aggregated in each task.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        upward = (both.join(lowest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = upward.groupBy("a").agg(F.min("b").alias("low"))
        downward = (upward.join(lowest, "a").where("b <> low")
                    .select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = stored(downward.union(lowest).distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


# Rows of one block; a task holds one block of candidates and one of queries.
BLOCK_ROWS = 16_384


def block_count(rows: DataFrame) -> int:
    """Blocks of about ``BLOCK_ROWS`` rows that the table makes."""
    return max(1, -(-rows.count() // BLOCK_ROWS))


def meet_in_blocks(candidates: DataFrame, queries: DataFrame, search, schema: str) -> DataFrame:
    """Run ``search(candidate block, query block)`` on pandas frames, for every pair of blocks.

    For a stated query set against all rows. ``candidates`` has a column ``block``
    from 0 on; queries are dealt into blocks by a hash of ``vec_id``. No task grows with the input.
    """
    groups = block_count(queries)
    last = candidates.agg(F.max("block")).first()[0] or 0
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    left = candidates.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = queries.withColumn("group", group).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last))))
    return left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInPandas(search, schema)
