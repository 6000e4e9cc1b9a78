"""Table lineage: direct neighbours, transitive closure and failure impact.

Closures are computed by breadth-first search in DataFrame rounds: each round
joins the newest frontier to the edge table and anti-joins the pairs already
known, so a pair first appears at its shortest hop count.  Each round is
checkpointed to the shared checkpoint folder to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.runs import latest_runs
from ledgerline.session import checkpoint_root


def table_name(c) -> F.Column:
    """Table names compare case-insensitively after trimming."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def distinct_edges(table_edges: DataFrame) -> DataFrame:
    return (table_edges.select(table_name("source_table").alias("src"),
                               table_name("target_table").alias("dst"))
            .distinct())


def table_lineage(table_edges: DataFrame, table: str) -> DataFrame:
    """Direct upstream and downstream tables of one table, repeated edges once."""
    t = table.strip().lower()
    edges = distinct_edges(table_edges)
    up = edges.filter(F.col("dst") == t).select(F.lit("upstream").alias("direction"),
                                                 F.col("src").alias("related_table"))
    down = edges.filter(F.col("src") == t).select(F.lit("downstream").alias("direction"),
                                                   F.col("dst").alias("related_table"))
    return (up.unionByName(down).distinct()
            .select(F.lit(t).alias("table"), "direction", "related_table"))


def reachable(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Shortest hop count from each seed key to every node it reaches.

    ``seeds`` has columns ``key, node, hops``; ``edges`` has ``src, dst``.
    Returns ``key, node, hops`` with the least hops per (key, node).  Stops
    when a round finds no new pair.
    """
    spark = seeds.sparkSession
    checkpoint_root(spark)
    frontier = seeds.groupBy("key", "node").agg(F.min("hops").alias("hops")).checkpoint()
    known = frontier
    while True:
        step = (frontier.join(edges, frontier["node"] == edges["src"])
                .select("key", F.col("dst").alias("node"), (F.col("hops") + 1).alias("hops"))
                .groupBy("key", "node").agg(F.min("hops").alias("hops")))
        new = step.join(known, ["key", "node"], "left_anti").checkpoint()
        if new.isEmpty():
            break
        known = known.unionByName(new)
        frontier = new
    return known


def lineage_closure(table_edges: DataFrame) -> DataFrame:
    """Every (table, direction, related_table) joined by a directed path, with least hops."""
    edges = distinct_edges(table_edges)
    seeds = edges.select(F.col("src").alias("key"), F.col("dst").alias("node"), F.lit(1).alias("hops"))
    paths = reachable(seeds, edges)
    down = paths.select(F.col("key").alias("table"), F.lit("downstream").alias("direction"),
                        F.col("node").alias("related_table"), F.col("hops").cast("int").alias("hops"))
    up = paths.select(F.col("node").alias("table"), F.lit("upstream").alias("direction"),
                      F.col("key").alias("related_table"), F.col("hops").cast("int").alias("hops"))
    return down.unionByName(up)


def failed_run_impact(flows: DataFrame, flow_runs: DataFrame, table_edges: DataFrame) -> DataFrame:
    """Tables made stale by pipelines whose latest run failed.

    A failed pipeline's own targets are at hops 0; everything downstream of
    them follows with the least number of edges from any of them.
    """
    failed = (flows.select("pipeline_id")
              .join(latest_runs(flow_runs), "pipeline_id")
              .filter(F.col("latest.state") == "FAILED")
              .select("pipeline_id"))
    own = (table_edges.filter(F.col("pipeline_id").isNotNull())
           .select("pipeline_id", table_name("target_table").alias("node"))
           .join(failed, "pipeline_id", "left_semi")
           .select(F.col("pipeline_id").alias("key"), "node", F.lit(0).alias("hops")))
    paths = reachable(own, distinct_edges(table_edges))
    return paths.select(F.col("key").alias("pipeline_id"), F.col("node").alias("impacted_table"),
                        F.col("hops").cast("int").alias("hops"))
