import hashlib
import re

from hypothesis import given, settings, strategies as st

from ledgerline.llm import fill_middle
from ledgerline.llm.fill_middle import BlockTree


@settings(max_examples=60, deadline=None)
@given(st.text(max_size=40), st.integers(1, 600), st.data())
def test_tree_finds_every_boundary(piece, repeats, data):
    text = (piece * repeats).encode()
    tree = BlockTree(text)
    assert tree.units == tree.chars == len(piece) * repeats
    count = data.draw(st.integers(0, tree.units))
    end, chars = tree.end_of(count)
    assert chars == count and text[:end].decode() == (piece * repeats)[:count]


def test_tree_with_words_as_units():
    text = "naïve words, größer ones ".encode() * 2_000
    pattern = re.compile(rb"\S+\s*")
    ends = [m.end() for m in pattern.finditer(text)]
    tree = BlockTree(text, pattern)
    assert tree.units == len(ends)
    for count in (1, 2, 999, 4_000, len(ends)):
        end = ends[count - 1]
        assert tree.end_of(count) == (end, len(text[:end].decode()))


def brute(doc_id, text):
    """The same rearrangement by slicing strings."""
    draws = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(draws[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return text, "plain", None, None
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if h[3] % 100 < 20:
        return f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", "spm", a, b - a
    return f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "psm", a, b - a


def test_equals_slicing_and_restores(spark, documents_of, odd_documents):
    rows = [(i, f"<<S ö{i} text P> " * (i % 9 * 100), "a") for i in range(1, 120)] + [(500, "has <M> inside", "a")]
    for documents in (documents_of(rows), odd_documents):
        texts = {r.doc_id: r.text or "" for r in documents.collect()}
        moved = fill_middle.fill_in_middle(documents)
        got = moved.withColumn("restored", fill_middle.restored_text("text", "form")).collect()
        assert len(got) == documents.count()
        for row in got:
            assert (row.text, row.form, row.prefix_chars, row.middle_chars) == brute(row.doc_id, texts[row.doc_id])
            assert row.restored == texts[row.doc_id] and row.n_units == len(texts[row.doc_id])
    assert fill_middle.fill_in_middle(odd_documents.limit(0)).collect() == []


def test_cuts_between_words(spark, documents_of):
    documents = documents_of([(i, "some short words follow here " * 5, "a") for i in range(40)])
    for row in fill_middle.fill_in_middle(documents, unit=r"\S+\s*").where("form = 'psm'").collect():
        prefix = row.text[3:3 + row.prefix_chars]
        assert row.n_units == 25 and (prefix == "" or prefix.endswith(" "))
