"""Nearest neighbours over shifted Hilbert curves, checked block by block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.llm.common import block_count, meet_in_blocks, stored

CURVES = 4
AXES = 6
BITS = 10
# Rows on each side of a query along a curve that are compared with it.
WINDOW = 64


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of grid cells with ``bits`` bits on each axis; shape (rows, axes)."""
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i, axis in enumerate(axes):
            high = (axis >> level) & 1 == 1
            swap = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(high, low, swap)
            axes[i] = axes[i] ^ swap if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn = np.where((axes[-1] >> level) & 1 == 1, turn ^ ((1 << level) - 1), turn)
    keys = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> level) & 1
    return keys


def curve_keys(vectors: np.ndarray, scale: float) -> np.ndarray:
    """One Hilbert key for each of the curves: each has its own random projection and shift."""
    keys = []
    for curve in range(CURVES):
        random = np.random.default_rng([curve, vectors.shape[1]])
        spread = vectors @ random.normal(size=(vectors.shape[1], AXES)) / scale
        shifted = (1 / (1 + np.exp(-2 * np.clip(spread, -20, 20))) + random.random(AXES)) / 2
        keys.append(hilbert_keys((shifted * ((1 << BITS) - 1)).astype(np.int64), BITS))
    return np.stack(keys, axis=1)


def _distances(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def _closest(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest scores, ties to the smaller id."""
    if len(scores) > k:
        within = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
    else:
        within = np.arange(len(scores))
    return within[np.lexsort((ids[within], scores[within]))[:k]]


def _smallest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, by Euclidean distance.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score`` (the distance in double precision), nearest first, ties
    to the smaller id; a query's own id is no neighbour. Fewer rows are returned where
    there are fewer candidates. Vectors that are null, zero, or hold a null or
    non-finite component take no part, nor do null ids; vectors of different lengths
    are never compared. Repeated rows count once.

    Every vector is placed on several Hilbert curves, each with its own
    projection and shift. Spark range-partitions them by key, and windows of
    neighbouring keys are merged and reranked into a first bound for each query.
    An exact check follows: blocks of the first curve that could hold a closer
    vector are searched, and the others are skipped by their centre and radius.
    Of equal vectors only the ``k + 1`` smallest ids can matter, and only those are compared.
    """
    usable = F.expr("""vec_id is not null and exists(embedding, x -> x <> 0) and forall(embedding,
        x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    clean = lambda df: df.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = clean(vectors).distinct().withColumn("copy", F.row_number().over(copies)).where(
        F.col("copy") <= k + 1).drop("copy")
    asked = clean(queries).distinct().withColumn("asked", F.lit(True))
    rows = candidates.withColumn("asked", F.lit(False)).union(asked)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    scale = candidates.agg(F.avg(length)).first()[0] or 1.0

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["embedding"].str.len()):
                yield part.assign(keys=list(curve_keys(np.stack(part["embedding"]), scale)))

    schema = "vec_id long, embedding array<double>, asked boolean"
    placed = stored(rows.mapInPandas(keyed, f"{schema}, keys array<long>"), "curve-keys")

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compares each query with its neighbours along the curve; the last rows of a batch go on to the next."""
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            yield from _along_curve(held, k)
            held = held.iloc[-2 * WINDOW:]

    near = (placed.select("vec_id", "embedding", "asked", F.posexplode("keys").alias("curve", "key"))
            .repartitionByRange("curve", F.size("embedding"), "key")
            .sortWithinPartitions("curve", F.size("embedding"), "key", "vec_id")
            .mapInPandas(windows, "query_id long, vec_id long, score double"))
    near = stored(_smallest(near.distinct(), k).drop("rank"), "curve-neighbours")
    bounds = near.groupBy("query_id").agg(F.when(F.count("*") == k, F.max("score")).alias("bound"))
    asked = placed.where("asked").join(bounds, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "embedding", "bound")

    def check(block: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        found = []
        for size, own in block.groupby(block["embedding"].str.len()):
            matrix, ids = np.stack(own["embedding"]), own["vec_id"].to_numpy()
            centre = matrix.mean(axis=0)
            radius = _distances(centre, matrix).max()
            squares = (matrix ** 2).sum(axis=1)
            for query, vector, bound in zip(some["vec_id"], some["embedding"], some["bound"]):
                if len(vector) != size or np.linalg.norm(vector - centre) - radius > bound * (1 + 1e-9):
                    continue
                rough = squares - 2 * (matrix @ vector) + vector @ vector
                slack = 1e-9 * (squares.max() + vector @ vector)
                limit = np.partition(rough, k)[k] if len(rough) > k else np.inf
                limit = min(limit, np.inf if np.isnan(bound) else bound ** 2) + slack
                close = np.flatnonzero((rough <= limit) & (ids != query))
                scores = _distances(vector, matrix[close])
                best = _closest(ids[close], scores, k)
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[close][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    rest = placed.where("not asked").select("vec_id", "embedding", F.col("keys")[0].alias("key"))
    blocks = stored(rest.repartitionByRange(block_count(rest), "key").select(
        "vec_id", "embedding", F.spark_partition_id().alias("block")), "curve-blocks")
    checked = meet_in_blocks(blocks, asked, check, "query_id long, vec_id long, score double")
    return _smallest(near.union(checked).distinct(), k).select("query_id", "rank", "vec_id", "score")


def _along_curve(rows: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    ids, asked = rows["vec_id"].to_numpy(), rows["asked"].to_numpy(bool)
    sizes, curve, vectors = rows["embedding"].str.len().to_numpy(), rows["curve"].to_numpy(), rows["embedding"]
    for at in np.flatnonzero(asked):
        low = max(at - WINDOW, 0)
        around = np.arange(low, min(at + WINDOW + 1, len(rows)))
        around = around[~asked[around] & (ids[around] != ids[at]) & (sizes[around] == sizes[at])
                        & (curve[around] == curve[at])]
        if len(around):
            scores = _distances(vectors.iloc[at], np.stack(vectors.iloc[around]))
            best = _closest(ids[around], scores, k)
            yield pd.DataFrame({"query_id": ids[at], "vec_id": ids[around][best], "score": scores[best]})
