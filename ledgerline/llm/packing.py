"""Best-fit packing of documents into training sequences under conflicts."""

from __future__ import annotations

from bisect import bisect_left, insort
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

# Characters of one training sequence.
CAPACITY = 16_384
# A task packs about this many pieces, or this many characters, together.
SHARD_PIECES = 4_000
SHARD_CHARS = 16_000_000


def best_fit(lengths: list[int], conflicts: list[int], capacity: int) -> list[int]:
    """Bin number of each piece; pieces are placed in the given order.

    Open bins stand in order of their free room, each with the bitmap of what
    it holds. The search starts at the smallest sufficient room and goes on to
    the next larger until a bin shares no bit with the piece, so the tightest
    compatible bin is always found. If there is none, a new bin opens.
    """
    rooms: list[tuple[int, int]] = []
    bitmaps: list[int] = []
    chosen = []
    for length, conflict in zip(lengths, conflicts):
        at = bisect_left(rooms, (length, -1))
        while at < len(rooms) and bitmaps[rooms[at][1]] & conflict:
            at += 1
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(bitmaps)
            bitmaps.append(0)
        bitmaps[number] |= conflict
        if room > length:
            insort(rooms, (room - length, number))
        chosen.append(number)
    return chosen


def _bits(values: pd.Series, shift: int = 0) -> list[int]:
    """One bit for each distinct value; nulls conflict with nothing."""
    codes, _ = pd.factorize(values)
    return [1 << (int(c) + shift) if c >= 0 else 0 for c in codes]


def text_cluster() -> Column:
    """Duplicate cluster of a document: equal letters and digits, whatever the case, spacing and marks."""
    return F.xxhash64(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", ""))


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, cluster: Column | None = None) -> DataFrame:
    """Pack whole texts into sequences of at most ``capacity`` characters.

    Returns one row for each sequence: ``sequence_id``, ``n_chars``, and in
    packing order ``doc_ids``, ``parts`` (the piece's number within its
    document) and ``texts``. A text longer than a sequence is cut into full
    pieces and a rest. No sequence holds two documents of one source or one
    duplicate ``cluster`` (by default :func:`text_cluster`); a null source
    conflicts with none. Documents are dealt by a hash into shards of bounded
    size, and each shard is packed longest piece first.

    Null and empty texts have nothing to place and are in no sequence. Null
    ids are packed like others. Rows that repeat are clusters, so they land in
    different sequences. Ties go by id. Other columns are ignored.
    """
    pieces = documents.where("length(text) > 0").select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        (text_cluster() if cluster is None else cluster).alias("cluster"),
        F.posexplode(F.regexp_extract_all("text", F.lit("(?s).{1,%d}" % capacity), F.lit(0))).alias("part", "text"))
    chars = F.length("text").cast("long")
    size = documents.where("length(text) > 0").agg(
        F.sum(F.ceil(chars / capacity)).alias("pieces"), F.sum(chars).alias("chars")).first()
    shards = max(1, ceil((size["pieces"] or 0) / SHARD_PIECES), ceil((size["chars"] or 0) / SHARD_CHARS))

    def packed(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.assign(length=shard["text"].str.len())
        shard = shard.sort_values(["length", "doc_id", "part"], ascending=[False, True, True], ignore_index=True)
        sources = _bits(shard["source"])
        clusters = _bits(shard["cluster"], shift=shard["source"].nunique())
        shard["bin"] = best_fit(shard["length"].tolist(), [a | b for a, b in zip(sources, clusters)], capacity)
        out = shard.groupby("bin").agg(n_chars=("length", "sum"), doc_ids=("doc_id", list), parts=("part", list),
                                       texts=("text", list))
        out.insert(0, "sequence_id", out.index + (int(shard["shard"].iloc[0]) << 24))
        out["doc_ids"] = [[None if pd.isna(i) else int(i) for i in ids] for ids in out["doc_ids"]]
        return out

    return (pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "part", "cluster"), F.lit(shards)))
            .groupBy("shard").applyInPandas(
                packed, "sequence_id long, n_chars long, doc_ids array<long>, parts array<int>, texts array<string>"))
