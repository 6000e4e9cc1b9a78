import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import jobs, token_files
from ledgerline.session import scratch_path


@pytest.fixture(scope="module")
def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder, jobs.TOKENIZER_FILE).read_text("utf-8")


def test_pieces_give_the_ids_of_whole_texts(definition):
    encoder = token_files.TextEncoder(definition)
    texts = ["Don't stop.\nIt's 12.50, isn't it?", " leading", "trailing ", "two  spaces", "a\n\nb", "\n", "größe größe!!",
             "tab\there", "a \n b", "x\x1cy \x85z", "end<|endoftext|>more", "word, word. Word; WORD", "日本語 テスト。", "a.b,c d.", "!? ,."]
    for text in texts * 2:
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == want, text


def test_latin_words_need_no_search_for_their_ends(definition):
    encoder = token_files.TextEncoder(definition)
    encoder.split = None
    for letter in filter(str.isalpha, map(chr, range(ord(token_files.LATIN_END)))):
        for piece in (letter, f"gr{letter}ße!?", f"{letter}{letter}.", f"\n{letter}s,"):
            text = piece if piece.startswith("\n") else f" {piece}"
            want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.pieces[piece], "<u2").tolist() == want, piece


def test_files_hold_every_document_in_order(spark, odd_documents, definition):
    from tokenizers import Tokenizer

    parts = token_files.write_token_files(odd_documents, definition, 2, scratch_path(spark, "test-tokens"))
    got = token_files.read_token_files(parts).orderBy("position").collect()
    rows = [(r.doc_id, r.text or "") for r in odd_documents.collect()]
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r.position for r in got] == list(range(len(rows)))
    tokenizer, start = Tokenizer.from_str(definition), 0
    texts = dict(rows)
    for row in got:
        want = np.array(tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert row.start == start and zlib.crc32(row.ids) == zlib.crc32(want)
        start += len(want) // 4
    empty = token_files.write_token_files(odd_documents.limit(0), definition, 2, scratch_path(spark, "test-tokens"))
    assert token_files.read_token_files(empty).collect() == []


def test_small_reads_split_nowhere_else(spark, documents_of, definition):
    rows = [(i, "word " * (i % 7), "a") for i in range(50)]
    parts = token_files.write_token_files(documents_of(rows), definition, 2, scratch_path(spark, "test-tokens"))
    got = token_files.read_token_files(parts, rows_at_once=3, tokens_at_once=5).orderBy("position")
    want = token_files.read_token_files(parts).orderBy("position")
    assert got.collect() == want.collect()
    assert parts.agg(F.sum("documents")).first()[0] == 50
