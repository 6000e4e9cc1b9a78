import re

import numpy as np
import pytest
import xxhash

from ledgerline.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(codes, max_bits):
    component = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if bin(int(codes[i]) ^ int(codes[j])).count("1") <= max_bits and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return component


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "a b c", "A B c d\x0be É É é a b c d", "x " * 500])
def test_fingerprint_follows_its_definition(text):
    assert simhash.text_fingerprint(text.encode() if text else None) == plain_fingerprint(text)


def test_links_join_exactly_the_brute_force_components():
    random = np.random.default_rng(1)
    centres = random.integers(0, 1 << 63, 12, dtype=np.uint64)
    codes = [centres]
    for _ in range(60):
        flips = np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 64, (3, 12), dtype=np.uint64), axis=0)
        codes.append(centres ^ flips)
    codes = np.unique(np.concatenate(codes))
    a, b = simhash.forest_links(np.zeros(len(codes), np.int64), codes, 4)
    component = np.arange(len(codes))
    component[a] = component[b]
    same = lambda labels: np.equal.outer(labels, labels)
    assert (same(component) == same(np.array(plain_components(codes, 4)))).all()


@pytest.mark.parametrize("group", [50_000, 3])
def test_routing_loses_no_link(spark, monkeypatch, group):
    monkeypatch.setattr(simhash, "ROUTED_GROUP", group)
    random = np.random.default_rng(2)
    centres = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    codes = np.unique(np.concatenate([centres] + [
        centres ^ np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 64, (4, 40), dtype=np.uint64), axis=0)
        for _ in range(6)]))
    table = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes.view(np.int64))], "node long, code long")
    found = {r.node: r.component for r in simhash.component_ids(simhash.near_links(table, 4)).collect()}
    assert [found.get(i, i) for i in range(len(codes))] == plain_components(codes, 4)


def test_one_document_of_each_group_stays(documents_of):
    base = " ".join(f"word{i}" for i in range(300))
    rows = documents_of([(3, base, "a"), (1, base.upper(), "b"), (2, "something else entirely is here", "a"),
                         (8, "", "a"), (9, None, "a"), (2, "something else entirely is here", "a")])
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(rows).collect()}
    assert groups == {(1, 1), (3, 1), (2, 2), (8, 8), (9, 8)}
    kept = simhash.drop_near_duplicates(rows)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 8]
    assert kept.columns == rows.columns


def test_odd_rows_and_empty_table(odd_documents):
    assert simhash.near_duplicates(odd_documents).count() == odd_documents.count()
    assert simhash.near_duplicates(odd_documents.limit(0)).collect() == []
    assert simhash.drop_near_duplicates(odd_documents).where("doc_id is null").count() == 1
