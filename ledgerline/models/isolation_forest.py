"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) trained and scored on Spark.

Training: every tree draws its own sample of ``min(256, n)`` rows without
replacement by ranking a hash of (seed, tree, row key), so the sample does
not depend on partitioning.  Trees are
grown in parallel with ``applyInPandas``, one group per tree, and come back
as a node table of at most ``n_trees * (2 ** (depth + 1) - 1)`` rows (51,100
with the defaults), a proven bound that makes the forest safe to broadcast.

Scoring walks every tree level by level with numpy inside ``mapInPandas``:
path length is the leaf depth plus c(leaf size), and
``score = -(2 ** (-mean_path / c(sample size)))``, in [-1, 0), lower is
stranger.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_TREES = 100
MAX_SAMPLES = 256
CONTAMINATION = 0.05
SEED = 42
EULER_GAMMA = 0.5772156649

NODE_SCHEMA = ("tree_id int, node_id int, feature int, threshold double, "
               "left int, right int, size long, depth int")


def average_path(m: np.ndarray | float) -> np.ndarray:
    """c(m): mean unsuccessful-search path of a binary search tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out = np.where(m == 2, 1.0, out)
    big = m > 2
    mm = np.where(big, m, 3.0)
    out = np.where(big, 2.0 * (np.log(mm - 1.0) + EULER_GAMMA) - 2.0 * (mm - 1.0) / mm, out)
    return out


@dataclass
class Forest:
    nodes: pd.DataFrame
    features: tuple
    sample_size: int
    threshold: float | None = None

    def arrays(self):
        """Dense per-tree arrays, indexed by (tree, node)."""
        nodes = self.nodes
        n_trees = int(nodes["tree_id"].max()) + 1
        width = int(nodes["node_id"].max()) + 1
        feat = np.full((n_trees, width), -1, dtype=np.int64)
        thr = np.zeros((n_trees, width))
        left = np.zeros((n_trees, width), dtype=np.int64)
        right = np.zeros((n_trees, width), dtype=np.int64)
        leaf_path = np.zeros((n_trees, width))
        t, n = nodes["tree_id"].to_numpy(), nodes["node_id"].to_numpy()
        feat[t, n] = nodes["feature"].to_numpy()
        thr[t, n] = nodes["threshold"].to_numpy()
        left[t, n] = nodes["left"].to_numpy()
        right[t, n] = nodes["right"].to_numpy()
        leaf_path[t, n] = nodes["depth"].to_numpy() + average_path(nodes["size"].to_numpy())
        return feat, thr, left, right, leaf_path


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int, tree_id: int) -> list[tuple]:
    """Grow one isolation tree over sample ``x``; returns node tuples."""
    nodes: list[tuple] = []
    stack = [(np.arange(len(x)), 0, 0)]
    next_id = 1
    while stack:
        idx, node_id, depth = stack.pop()
        sub = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            nodes.append((tree_id, node_id, -1, 0.0, -1, -1, len(idx), depth))
            continue
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            nodes.append((tree_id, node_id, -1, 0.0, -1, -1, len(idx), depth))
            continue
        f = int(rng.choice(usable))
        split = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < split
        left_id, right_id = next_id, next_id + 1
        next_id += 2
        nodes.append((tree_id, node_id, f, split, left_id, right_id, len(idx), depth))
        stack.append((idx[go_left], left_id, depth + 1))
        stack.append((idx[~go_left], right_id, depth + 1))
    return nodes


def _tree_builder(features, seed: int, max_depth: int):
    cols = list(features)

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        pdf = pdf.sort_values("_rank")
        x = pdf[cols].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree_id])
        return pd.DataFrame(_grow(x, rng, max_depth, tree_id),
                            columns=["tree_id", "node_id", "feature", "threshold", "left", "right", "size", "depth"])
    return build


def tree_samples(train: DataFrame, features, key: str, n_trees: int, sample_size: int, seed: int) -> DataFrame:
    """Each tree's sample: rows ranked by hash(seed, tree, key), the first ``sample_size`` kept.

    The rank limit also holds within each task, so at most ``sample_size``
    rows of a tree leave a task for the shuffle.
    """
    from pyspark.sql import Window
    trees = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree_id")
    expanded = train.select(key, *features, trees).withColumn(
        "_rank", F.xxhash64(F.lit(seed), F.col("tree_id"), F.col(key)))
    w = Window.partitionBy("tree_id").orderBy("_rank", key)
    return expanded.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= sample_size).drop("_pos")


def fit_forest(train: DataFrame, features, key: str = "hour_start", n_trees: int = N_TREES,
               max_samples: int = MAX_SAMPLES, seed: int = SEED) -> Forest:
    """Grow the forest on ``train``; raises ValueError for fewer than two rows."""
    features = tuple(features)
    n = train.count()
    if n < 2:
        raise ValueError(f"the anomaly detector needs at least two training rows, got {n}")
    psi = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(psi)))
    samples = tree_samples(train, features, key, n_trees, psi, seed)
    nodes = (samples.groupBy("tree_id")
             .applyInPandas(_tree_builder(features, seed, max_depth), NODE_SCHEMA)
             .toPandas())
    nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    return Forest(nodes=nodes, features=features, sample_size=psi)


def _forest_payload(forest: Forest) -> dict:
    """Picklable dense arrays of the forest, for a broadcast variable."""
    feat, thr, left, right, leaf_path = forest.arrays()
    norm = float(average_path(forest.sample_size)) if forest.sample_size > 1 else 1.0
    return {"feat": feat, "thr": thr, "left": left, "right": right, "leaf_path": leaf_path,
            "norm": norm, "cols": list(forest.features)}


def _scorer(payload: dict):
    feat, thr, left, right, leaf_path = (payload[k] for k in ("feat", "thr", "left", "right", "leaf_path"))
    norm, cols = payload["norm"], payload["cols"]
    n_trees = feat.shape[0]

    def score(pdf: pd.DataFrame) -> np.ndarray:
        x = pdf[cols].to_numpy(dtype=float)
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for t in range(n_trees):
            node = np.zeros(len(x), dtype=np.int64)
            while True:
                f = feat[t, node]
                inner = f >= 0
                if not inner.any():
                    break
                val = x[rows, np.where(inner, f, 0)]
                nxt = np.where(val < thr[t, node], left[t, node], right[t, node])
                node = np.where(inner, nxt, node)
            total += leaf_path[t, node]
        mean_path = total / n_trees
        return -np.power(2.0, -mean_path / norm)
    return score


def score_forest(forest: Forest, df: DataFrame, out: str = "anomaly_score") -> DataFrame:
    """``df`` with the anomaly score (and ``is_anomaly`` when the forest has a threshold).

    Rows with a null feature get null outputs.
    """
    spark = df.sparkSession
    forest_bc = spark.sparkContext.broadcast(_forest_payload(forest))
    cols = list(forest.features)
    schema = T.StructType(list(df.schema.fields) + [T.StructField(out, T.DoubleType(), True)])

    def run(batches):
        score = _scorer(forest_bc.value)
        for pdf in batches:
            complete = pdf[cols].notna().all(axis=1).to_numpy()
            result = np.full(len(pdf), np.nan)
            if complete.any():
                result[complete] = score(pdf.loc[complete])
            pdf = pdf.copy()
            pdf[out] = np.where(complete, result, None)
            pdf[out] = pdf[out].astype("float64")
            yield pdf

    scored = df.mapInPandas(run, schema)
    scored = scored.withColumn(out, F.when(~F.isnan(out), F.col(out)))
    if forest.threshold is not None:
        scored = scored.withColumn("is_anomaly", F.col(out) < F.lit(forest.threshold))
    return scored


def training_threshold(scored_train: DataFrame, contamination: float = CONTAMINATION,
                       score: str = "anomaly_score") -> float:
    """The ``contamination`` percentile of the training scores, taken as an observed score.

    The discrete percentile is the smallest score with at least that share of
    scores at or below it, so strictly fewer than that share lie below it:
    at most ``contamination`` of the training rows are flagged.
    """
    q = F.expr(f"percentile_disc({float(contamination)}) WITHIN GROUP (ORDER BY `{score}`)")
    return float(scored_train.agg(q).first()[0])


def fit_detector(train: DataFrame, features, key: str = "hour_start", contamination: float = CONTAMINATION,
                 seed: int = SEED, n_trees: int = N_TREES) -> Forest:
    """Fit the forest and set its threshold from the training scores."""
    forest = fit_forest(train, features, key=key, n_trees=n_trees, seed=seed)
    forest.threshold = training_threshold(score_forest(forest, train.select(key, *features)), contamination)
    return forest
