"""Importance resampling: documents drawn by how much they resemble a target collection."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.llm.common import stored

BUCKETS = 10_000
LONGEST = 3
LEAST_WORDS = 20
# Bytes of the words that are hashed together.
AT_ONCE = 4_000_000
# ASCII letters and digits and every byte of other characters, after lower-casing A-Z.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _zero_byte_table() -> np.ndarray:
    """For each of a checksum's four bytes and its 256 values, what one zero byte more makes of it.

    A checksum is linear, so the checksum of joined texts is that of the first,
    moved on by the length of the second, xor that of the second.
    """
    blank = crc32(b"\0")
    bits = np.array([crc32(b"\0", 1 << i) ^ blank for i in range(32)], np.uint32)
    values = np.arange(256)
    table = np.zeros((4, 256), np.uint32)
    for place in range(4):
        for bit in range(8):
            table[place] ^= np.where(values >> bit & 1, bits[8 * place + bit], 0).astype(np.uint32)
    return table


def _moved(sums: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24])


class FeatureCounter:
    """Counts the runs of one to three words of texts in hashed buckets."""

    def __init__(self):
        # Tables that move a checksum on by 1, 2, 4, ... bytes.
        self.doublings = [_zero_byte_table()]

    def _moved_by(self, sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Every checksum moved on by its own number of bytes."""
        power = 0
        while len(lengths) and lengths.max() >> power:
            if power == len(self.doublings):
                self.doublings.append(_moved(self.doublings[-1], self.doublings[-1]))
            sums = np.where(lengths >> power & 1, _moved(sums, self.doublings[power]), sums)
            power += 1
        return sums

    def features(self, words: list[bytes]) -> list[np.ndarray]:
        """Buckets of all runs of one word, of two and of three; a run's number is that of its first word."""
        own = np.fromiter(map(crc32, words), np.uint32, len(words))
        length = np.fromiter(map(len, words), np.int64, len(words))
        spaced = self._moved_by(np.full(len(words), crc32(b" "), np.uint32), length) ^ own
        runs = [own]
        for n in range(1, LONGEST):
            runs.append(self._moved_by(runs[-1][:-1], length[n:] + 1) ^ spaced[n:] if len(words) > n
                        else np.zeros(0, np.uint32))
        return [run % BUCKETS for run in runs]

    def counts(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
        """Number of words and counts by bucket of each text; texts are hashed many at a time."""
        found: list[list[bytes]] = []
        size = 0
        for text in texts:
            found.append(_WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(_LOWER)))
            size += len(found[-1])
            if size * 8 >= AT_ONCE:
                yield from self._counted(found)
                found, size = [], 0
        yield from self._counted(found)

    def _counted(self, found: list[list[bytes]]) -> Iterator[tuple[int, np.ndarray]]:
        runs = self.features([word for words in found for word in words])
        at = 0
        for words in found:
            own = [run[at:max(at + len(words) - n, at)] for n, run in enumerate(runs)]
            yield len(words), np.bincount(np.concatenate(own).astype(np.int64), minlength=BUCKETS)
            at += len(words)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Plane k holds bit k of every value, packed into 64-bit words: shape (planes, words)."""
    planes = max(1, int(values.max()).bit_length())
    bits = (values[None, :] >> np.arange(planes)[:, None] & 1).astype(np.uint8)
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class GainPlanes:
    """Signed gains of the buckets as bit planes, one set for gains and one for losses."""

    def __init__(self, gains: np.ndarray):
        sets = [(sign, bit_planes(np.maximum(sign * gains, 0))) for sign in (1, -1)]
        self.planes = np.concatenate([planes for _, planes in sets])
        self.powers = np.concatenate([sign * (1 << np.arange(len(planes))) for sign, planes in sets]).astype(np.int64)

    def weight(self, counts: np.ndarray) -> int:
        """The sum of count times gain over all buckets, exactly.

        Buckets set in a plane of the counts and one of the gains add that pair's power of two.
        """
        total = 0
        for power, plane in enumerate(bit_planes(counts)):
            common = np.bitwise_count(self.planes & plane).sum(axis=1, dtype=np.int64)
            total += int(common @ self.powers) << power
        return total


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features in each bucket over all rows of ``texts``, a column ``text``. Each task adds up its own."""
    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, total = FeatureCounter(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, counts in counter.counts(batch["text"].tolist()):
                total += counts
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    rows = (texts.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .mapInPandas(added, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(BUCKETS, np.int64)
    for row in rows:
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source."""
    all_source, all_target = int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(
        float((t + 1) * (all_source + BUCKETS)) / float((s + 1) * (all_target + BUCKETS))))
        for s, t in zip(source.tolist(), target.tolist())], np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents, likelier the more their wording is that of ``target``.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank`` for every row. The weight is the sum of bucket gains over the
    document's runs of one to three words. A Gumbel draw from a hash of ``seed``
    and ``doc_id`` is added, so that the highest scores are a sample without
    replacement. Of the documents with at least ``LEAST_WORDS`` words the drawn ones are
    ranked from 1, ties to the smaller ``doc_id``; all others have a null rank.

    Null and empty texts have no features and weight 0. Repeated rows get equal
    scores and ranks of their own. An empty target is taken as an even one.
    """
    planes = GainPlanes(bucket_gains(bucket_counts(documents), bucket_counts(target)))

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = FeatureCounter()
        for batch in batches:
            rows = [(words, int(counts.sum()), planes.weight(counts)) for words, counts in counter.counts(
                batch["text"].tolist())]
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"]).assign(doc_id=batch["doc_id"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    weights = documents.select(F.col("doc_id").cast("long"), text).mapInPandas(
        weighed, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))), "weights")
    drawn = percent * scored.where(F.col("n_words") >= LEAST_WORDS).count() // 100
    return ranked(scored, F.col("n_words") >= LEAST_WORDS, [F.desc("score"), F.asc_nulls_last("doc_id")], drawn)


def ranked(rows: DataFrame, eligible, order: list, last: int) -> DataFrame:
    """``rows`` with ``rank``: 1 to ``last`` for the first eligible rows in ``order``, null for all others.

    Rows are sorted across tasks; a task's first rank follows from how many rows the tasks before it hold.
    """
    first = F.when(eligible, 0).otherwise(1)
    placed = stored(rows.repartitionByRange(first, *order).sortWithinPartitions(first, *order)
                    .withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33)
    # One row for each sorted part, so this window stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy(part.alias("part")).count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    rank = F.col("base") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (placed.withColumn("part", part).join(F.broadcast(bases), "part")
            .withColumn("rank", F.when(eligible & (rank <= last), rank)).drop("part", "base", "place"))
