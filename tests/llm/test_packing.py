import random
from collections import defaultdict

from ledgerline.llm import packing


def test_best_fit_takes_the_tightest_bin_without_conflict():
    random.seed(3)
    lengths = sorted((random.randint(1, 100) for _ in range(400)), reverse=True)
    conflicts = [1 << random.randrange(40) | 1 << random.randrange(40, 90) for _ in lengths]
    room, held, expected = [], [], []
    for length, conflict in zip(lengths, conflicts):
        fits = [(room[i], i) for i in range(len(room)) if room[i] >= length and not held[i] & conflict and room[i] > 0]
        at = min(fits)[1] if fits else len(room)
        if not fits:
            room.append(100)
            held.append(0)
        room[at] -= length
        held[at] |= conflict
        expected.append(at)
    assert packing.best_fit(lengths, conflicts, 100) == expected


def test_every_character_is_packed_once_and_no_conflict_shares_a_sequence(documents_of):
    random.seed(4)
    rows = [(i, f"{i} " + "lorem ipsum " * random.randint(0, 60), f"s{min(i % 7, 3)}") for i in range(200)]
    rows += [(1000, "Same  text!", "x"), (1001, "same text", "y"), (1001, "same text", "y")]
    sources = {i: s for i, _, s in rows}
    pieces = defaultdict(dict)
    count = 0
    for r in packing.pack_documents(documents_of(rows), capacity=300).collect():
        assert r.n_chars == sum(map(len, r.texts)) <= 300
        assert len({sources[i] for i in r.doc_ids}) == len(r.doc_ids)
        assert len({1000, 1001} & set(r.doc_ids)) < 2
        count += len(r.texts)
        for doc, part, text in zip(r.doc_ids, r.parts, r.texts):
            pieces[doc][part] = text
    assert {d: "".join(p[i] for i in sorted(p)) for d, p in pieces.items()} == {i: t for i, t, _ in rows}
    assert count == sum(-(-len(t) // 300) for _, t, _ in rows)


def test_odd_rows_and_empty_table(odd_documents):
    packed = packing.pack_documents(odd_documents).collect()
    assert sum(r.n_chars for r in packed) == sum(len(r.text or "") for r in odd_documents.collect())
    assert packing.pack_documents(odd_documents.limit(0)).collect() == []
