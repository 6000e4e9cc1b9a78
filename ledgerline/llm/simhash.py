"""Near-duplicate documents by SimHash and a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.common import component_ids, stored

HASH_SEED = 42
FANOUT = 8
# Fingerprints that share one routed segment; larger groups are routed again by a second segment.
ROUTED_GROUP = 50_000
PAIRS_AT_ONCE = 2_000_000


def text_fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of the lower-cased (A-Z only) word shingles of UTF-8 ``text``.

    Words are runs without ASCII white space. Repeated shingles count each
    time; a bit is set when more than half of the shingle hashes set it. A
    text shorter than one shingle is hashed whole; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words, 0)
    digest = xxhash.xxh64_intdigest
    votes, step = np.zeros(64, np.int64), 65_536
    for at in range(0, last + 1, step):
        to = min(at + step, last + 1)
        stops = ends[np.minimum(np.arange(at, to) + shingle_words, len(words)) - 1]
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts[at:to].tolist(), stops.tolist())],
                          dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > last + 1, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint's 64 bits as a signed long, for every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        hashed, "doc_id long, code long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchical index over fingerprints, one tree for each routed group.

    Codes are sorted by group and Gray rank. Each upper node covers up to
    ``FANOUT`` neighbours and holds the mask of bits on which all its codes
    agree, with their shared pattern. A search adds up the differences in the
    bits each level fixes first, and drops a whole subtree once the sum
    exceeds the limit.
    """

    def __init__(self, groups: np.ndarray, codes: np.ndarray):
        self.order = np.lexsort((gray_rank(codes), groups))
        codes, groups = codes[self.order], groups[self.order]
        self.codes = codes
        first = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
        self.tree = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(codes))))
        self.starts, shared, patterns = [], [np.full(len(codes), ~np.uint64(0))], [codes]
        ones = zeros = codes
        tree = self.tree
        while len(first) < len(tree):
            within = np.arange(len(tree)) - np.repeat(first, np.diff(np.append(first, len(tree))))
            starts = np.flatnonzero(within % FANOUT == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(zeros, starts)
            tree = tree[starts]
            first = np.flatnonzero(np.concatenate(([True], tree[1:] != tree[:-1])))
            self.starts.append(starts)
            shared.append(~(ones ^ zeros))
            patterns.append(ones)
        self.shared, self.patterns = shared, patterns

    def near(self, queries: np.ndarray, max_bits: int, skip=None) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions (query, code) of one group whose codes differ in at most ``max_bits`` bits."""
        top = len(self.starts)
        query, node = queries, self.tree[queries]
        fixed, differing = np.zeros(len(query), np.uint64), np.zeros(len(query), np.int64)
        for level in range(top, -1, -1):
            shared = self.shared[level][node]
            differing = differing + np.bitwise_count(
                (self.codes[query] ^ self.patterns[level][node]) & shared & ~fixed)
            keep = differing <= max_bits
            if skip is not None:
                keep &= ~skip(level, query, node)
            query, node, fixed, differing = query[keep], node[keep], shared[keep], differing[keep]
            if level:
                starts = self.starts[level - 1]
                below = np.append(starts, len(self.patterns[level - 1]))
                count = below[node + 1] - below[node]
                offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                query, fixed, differing = (np.repeat(x, count) for x in (query, fixed, differing))
                node = np.repeat(below[node], count) + offset
        return query, node


def forest_links(groups: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For every code with a partner in its group: its position and that of its component's first code.

    Only a spanning star of each component leaves the task, never all its
    pairs. Subtrees that already lie in the query's component are skipped, so
    a dense family of copies isn't compared pair by pair.
    """
    index = GrayIndex(groups, codes)
    size = len(codes)
    root = np.arange(size)

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    def join(left: np.ndarray, right: np.ndarray) -> None:
        for a, b in np.unique(np.stack([root[left], root[right]], 1), axis=0).tolist():
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        while (flat := root[root]).tobytes() != root.tobytes():
            root[:] = flat

    following = np.arange(1, size)
    close = ((index.tree[1:] == index.tree[:-1])
             & (np.bitwise_count(index.codes[1:] ^ index.codes[:-1]) <= max_bits))
    root[following[~close]] = following[~close]
    root[:] = np.maximum.accumulate(np.where(np.concatenate(([True], ~close)), np.arange(size), 0))
    largest = int(np.bincount(index.tree).max()) if size else 0
    step = max(1, PAIRS_AT_ONCE // max(largest, 1))
    for at in range(0, size, step):
        low, high = [root], [root]
        for starts in index.starts:
            low.append(np.minimum.reduceat(low[-1], starts))
            high.append(np.maximum.reduceat(high[-1], starts))
        joined = lambda level, query, node: (low[level][node] == root[query]) & (high[level][node] == root[query])
        query, node = index.near(np.arange(at, min(at + step, size)), max_bits, joined)
        if len(query):
            join(query, node)
    linked = np.flatnonzero(root != np.arange(size))
    return index.order[linked], index.order[root[linked]]


def _segments(bits: int, parts: int) -> list[tuple[int, int]]:
    """(shift, width) of ``parts`` nearly equal segments of a code."""
    edges = [bits * i // parts for i in range(parts + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _segment_keys(code, parts: int):
    """Array of one routing key for each segment: segment number and the code's bits there."""
    return F.array(*[
        F.xxhash64(F.lit(i), F.shiftrightunsigned(code, low).bitwiseAND(F.lit((1 << width) - 1)))
        for i, (low, width) in enumerate(_segments(64, parts))])


def near_links(codes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``-``b`` that connect all codes within ``max_bits`` bits of each other.

    ``codes`` has distinct ``code`` values and their ``node`` ids. Two codes
    that differ in at most ``max_bits`` bits agree on one of ``max_bits + 1``
    segments, so every code is routed once for each segment and only codes
    with an equal segment meet. A group of over ``ROUTED_GROUP`` codes is
    routed again by a second segment, cut half a segment further on; that loses
    no link, because the two codes agree on one segment of every cut.
    """
    parts = max_bits + 1
    routed = codes.select("node", "code", F.explode(_segment_keys(F.col("code"), parts)).alias("route"))
    crowded = routed.groupBy("route").count().where(F.col("count") > ROUTED_GROUP).select(
        "route", F.lit(True).alias("crowded"))
    half = 64 // parts // 2
    turned = F.shiftleft("code", half).bitwiseOR(F.shiftrightunsigned("code", 64 - half))
    finer = F.transform(_segment_keys(turned, parts), lambda key: F.xxhash64("route", key))
    routed = routed.join(crowded, "route", "left").select(
        "node", "code",
        F.explode(F.when(F.col("crowded"), finer).otherwise(F.array("route"))).alias("route"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([column.to_numpy() for column in batch.columns]) for batch in batches]
        if parts:
            node, code, route = np.concatenate(parts, axis=1)
            a, b = forest_links(route, code.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    return routed.repartition("route").mapInArrow(linked, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    Returns one row for each input row: ``doc_id``, ``code`` (the fingerprint
    as a signed long), ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits. Null, empty and blank texts have fingerprint
    zero and are linked like any other. Rows with a null id get a component
    but never name one, unless all its ids are null. Other columns are ignored.
    """
    hashed = stored(fingerprints(documents, shingle_words), "fingerprints")
    codes = stored(hashed.groupBy("code").agg(F.min("doc_id").alias("node")), "codes")
    components = component_ids(near_links(codes.where("node is not null"), max_bits))
    named = codes.join(components, "node", "left").select(
        "code", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(named, "code").select(
        "doc_id", "code", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate component, that with the smallest id.

    Rows that repeat an id count as copies, so one of them stays. Columns are
    unchanged. Rows without an id can't be told apart and are kept.
    """
    kept = (near_duplicates(documents, shingle_words, max_bits)
            .where("doc_id = component_id").select("doc_id").distinct())
    named = documents.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(documents.columns).union(documents.where("doc_id is null"))
