import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from ledgerline.llm import resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(lowered)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(crc32(r.encode()) % 10_000 for r in runs)


def brute(documents, target, percent=5):
    """Weights, scores and ranks by plain loops, as the definition says them."""
    source, wanted = Counter(), Counter()
    for _, text in documents:
        source += buckets(text)[1]
    for text in target:
        wanted += buckets(text)[1]
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 10_000)
                                                / ((source[b] + 1) * (wanted.total() + 10_000))))
    out = []
    for doc_id, text in documents:
        words, counts = buckets(text)
        weight = sum(n * gain(b) for b, n in counts.items())
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, words, counts.total(), weight, score, None])
    long = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(long[:percent * len(long) // 100], 1):
        row[5] = rank
    return out


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


def test_equals_the_definition(spark, documents_of, odd_documents):
    texts = [" ".join(f"{'ÄpfEl' if i % 3 else 'Birne'}{(i * j) % 17}" for j in range(i % 45)) for i in range(300)]
    target = [texts[44], texts[89], "", None]
    made = spark.createDataFrame([(t,) for t in target], "text string")
    for documents in (documents_of([(i, t, "a") for i, t in enumerate(texts)]), odd_documents):
        want = brute([(r.doc_id, r.text) for r in documents.collect()], target)
        assert in_order(resampling.resample(documents, made).collect()) == in_order(want)
        half = resampling.resample(documents, made, percent=50).collect()
        ranks = sorted(r.rank for r in half if r["rank"])
        assert ranks == list(range(1, len(ranks) + 1))


def test_empty_tables(spark, documents_of, odd_documents):
    none = spark.createDataFrame([], "text string")
    assert resampling.resample(odd_documents.limit(0), none).collect() == []
    assert resampling.resample(odd_documents, none).count() == odd_documents.count()


def test_planes_give_exact_sums():
    random = np.random.default_rng(3)
    gains = random.integers(-9_000, 9_000, resampling.BUCKETS)
    for high in (1, 2, 1_000, 1 << 30):
        counts = random.integers(0, high, resampling.BUCKETS)
        assert resampling.GainPlanes(gains).weight(counts) == int(counts @ gains)
