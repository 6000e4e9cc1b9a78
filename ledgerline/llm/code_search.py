"""Exact nearest binary codes by incremental multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.llm.common import block_count, meet_in_blocks, stored

SEGMENTS = 4
WIDTH = 16


class SegmentIndex:
    """Positions of 64-bit codes by the value of each 16-bit segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.segments = codes.view("<u2").reshape(-1, SEGMENTS)
        self.order = [np.argsort(self.segments[:, s], kind="stable") for s in range(SEGMENTS)]
        self.starts = [np.concatenate([[0], np.cumsum(np.bincount(self.segments[:, s], minlength=1 << WIDTH))])
                       for s in range(SEGMENTS)]
        self.flips: dict[int, np.ndarray] = {}

    def _flips(self, bits: int) -> np.ndarray:
        if bits not in self.flips:
            self.flips[bits] = np.array([sum(1 << b for b in chosen) for chosen in combinations(range(WIDTH), bits)])
        return self.flips[bits]

    def nearest(self, code: np.uint64, k: int, excluded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of all codes up to the ``k``-th smallest distance, ties included.

        Segment radii grow one segment at a time. When the first ``s + 1`` of m
        segments were searched to radius r and the others to r - 1, every code
        within m * r + s bits has been seen. The search ends once the k-th
        distance is within that bound.
        """
        seen = np.zeros(len(self.codes), bool)
        seen[excluded] = True
        found, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        values = np.array([code], np.uint64).view("<u2")
        counts = np.zeros(65, np.int64)
        for radius in range(WIDTH + 1):
            for segment in range(SEGMENTS):
                probes = int(values[segment]) ^ self._flips(radius)
                starts = self.starts[segment][probes]
                size = self.starts[segment][probes + 1] - starts
                spots = np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())
                new = self.order[segment][spots]
                new = new[~seen[new]]
                seen[new] = True
                bits = np.bitwise_count(self.codes[new] ^ code).astype(np.int64)
                found.append(new)
                distances.append(bits)
                counts += np.bincount(bits, minlength=65)
                covered = SEGMENTS * radius + segment
                if counts[:covered + 1].sum() >= k:
                    break
            else:
                continue
            break
        found, distances = np.concatenate(found), np.concatenate(distances)
        limit = int(np.searchsorted(np.cumsum(counts), k))
        return found[distances <= limit], distances[distances <= limit]


def sign_codes(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``code``: one bit for each of up to 64 components, set where it is positive.

    Null vectors have no code. Shorter vectors leave the upper bits at zero; null and NaN components give zero bits.
    A longer vector raises an error, as its code would leave components out.
    """

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.zeros((len(batch), 64), bool)
            for row, vector in zip(bits, batch["embedding"]):
                if len(vector) > 64:
                    raise ValueError(f"a code has 64 bits, but a vector has {len(vector)} components")
                row[:len(vector)] = np.asarray(vector, float) > 0
            yield pd.DataFrame({"vec_id": batch["vec_id"],
                                "code": np.packbits(bits, axis=1, bitorder="little").view("<i8")[:, 0]})

    return vectors.where("vec_id is not null and embedding is not null").select(
        F.col("vec_id").cast("long"), "embedding").mapInPandas(coded, "vec_id long, code long")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` codes with the fewest differing bits for each query code, exactly.

    Both tables have ``vec_id`` and ``code`` (64 bits as a long). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``distance``, ties to the smaller
    id; a query's own id is no neighbour. Rows with nulls take no part and
    repeated rows count once. Of equal codes only the ``k + 1`` smallest ids can
    matter, so a code that a third of all rows share costs no more than others.
    """
    clean = lambda df: df.where("vec_id is not null and code is not null").select("vec_id", "code").distinct()
    copies = Window.partitionBy("code").orderBy("vec_id")
    candidates = stored(clean(codes).withColumn("copy", F.row_number().over(copies)).where(
        F.col("copy") <= k + 1).select("vec_id", "code"), "codes")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(block_count(candidates))).cast("int")
    candidates = candidates.withColumn("block", block)

    def search(block: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block):
            ids = block["vec_id"].to_numpy()
            index = SegmentIndex(block["code"].to_numpy().astype(np.int64).view(np.uint64))
            for query, code in zip(some["vec_id"].to_numpy(), some["code"].to_numpy().view(np.uint64)):
                places, bits = index.nearest(code, k, np.flatnonzero(ids == query))
                best = np.lexsort((ids[places], bits))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[places][best], "distance": bits[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "distance": []})

    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (meet_in_blocks(candidates, clean(queries), search, "query_id long, vec_id long, distance int")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "distance"))
