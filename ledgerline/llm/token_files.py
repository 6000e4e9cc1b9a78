"""Token ids of a corpus in flat binary files that can be memory-mapped.

A corpus is a table of parts, in document order. Each part has three files:

- ``<name>.tokens``: the ids of its documents one after another, little-endian
  unsigned integers of 16 bits, or 32 if the vocabulary needs them;
- ``<name>.offsets``: where each document starts and the last one ends, counted
  in ids from the start of the part, as 64-bit integers;
- ``<name>.documents``: the documents' ids as 64-bit integers.

The table adds each part's bases, the documents and ids of all parts before it.
Files of tasks that failed or ran twice are in no row of it.
"""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from ledgerline.llm.common import stored

# Stands for a null document id in the files.
NO_ID = np.iinfo(np.int64).min
PARTS = "file string, width int, documents long, tokens long, first_document long, first_token long"
# Distinct pieces of text whose ids a task remembers, at most.
REMEMBERED = 2_000_000
# The first character after the Latin letters, which all versions of Unicode class alike.
LATIN_END = "\u0250"
# White space next to other white space, or other than a space or line end.
_UNEVEN = re.compile(r"\s(?:\s|(?<![ \n]))")


class _Remembered(dict):
    """Results of a function by its argument; each is worked out once."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, key):
        value = self[key] = self.function(key)
        return value


class TextEncoder:
    """Token ids of whole texts, without special tokens around them.

    A byte-level tokenizer cuts text before every space or line end that follows
    a word, whatever comes next. Texts are cut there, and each distinct piece is
    encoded once. Texts with other white space, texts that hold an added token
    and other kinds of tokenizer are encoded whole.
    """

    def __init__(self, definition: str):
        """``definition``: the JSON of a tokenizer file."""
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.kind = {2: "H", 4: "I"}[self.width]
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        splitter = self.tokenizer.pre_tokenizer
        self.by_pieces = (isinstance(splitter, pre_tokenizers.ByteLevel) and splitter.use_regex
                          and not splitter.add_prefix_space and self.tokenizer.normalizer is None)
        if self.by_pieces:
            # Each access to these parts of the tokenizer is slow.
            self.split, self.merge = splitter.pre_tokenize_str, self.tokenizer.model.tokenize
            # How the tokenizer writes the bytes of each Latin letter beyond ASCII.
            self.letters = {ord(c): self.split(c)[0][0] for c in map(chr, range(128, ord(LATIN_END))) if c.isalpha()}
        self.words = _Remembered(self._word_ids)
        self.pieces = _Remembered(self._piece_ids)

    def encode(self, text: str) -> bytes:
        """The ids of one text as little-endian unsigned integers of ``width`` bytes."""
        if not text:
            return b""
        if not self.by_pieces or _UNEVEN.search(text) or any(token in text for token in self.added):
            return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
            self.words.clear()
        first, *pieces = text.replace("\n", " \n").split(" ")
        head = b"".join([self.words[word] for word, _ in self.split(first)])
        return head + b"".join(map(self.pieces.__getitem__, pieces))

    def _piece_ids(self, piece: str) -> bytes:
        """Ids of what follows a space, or of a line end and what follows it."""
        word = piece.rstrip(".,;:!?")
        letters = word.removeprefix("\n")
        if letters.isalpha() and (letters.isascii() or max(letters) < LATIN_END):
            # One word, and its marks as another; byte-level models write a space as Ġ and a line end, a word itself, as Ċ.
            written = letters if letters.isascii() else letters.translate(self.letters)
            ids = self.words["Ġ" + written] if letters == word else self.words["Ċ"] + self.words[written]
            return ids + self.words[piece[len(word):]] if word != piece else ids
        words = self.split(piece if piece.startswith("\n") else " " + piece)
        return b"".join([self.words[word] for word, _ in words])

    def _word_ids(self, word: str) -> bytes:
        return array(self.kind, [token.id for token in self.merge(word)]).tobytes()


def write_token_files(documents: DataFrame, definition: str, end_id: int, folder: str) -> DataFrame:
    """Encode every document's whole text, append ``end_id`` to it and write the files to ``folder``.

    ``definition`` is the JSON of a tokenizer file. ``folder`` must be storage
    that all executors reach, as a path or URI. Returns the table of parts, with
    the columns of ``PARTS``.

    Documents lie in ascending order of ``doc_id``, null ids first; rows with
    equal ids are all kept, in a fixed order. A null or empty text has only the
    end id. An empty table gives no files and no rows.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next(batches, None)
        if batch is None:
            return
        encoder = TextEncoder(definition)
        end = array(encoder.kind, [end_id]).tobytes()
        store, path = fs.FileSystem.from_uri(folder)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        size = count = 0
        with (store.open_output_stream(f"{path}/{name}.tokens") as tokens,
              store.open_output_stream(f"{path}/{name}.offsets") as offsets,
              store.open_output_stream(f"{path}/{name}.documents") as ids):
            offsets.write(np.zeros(1, "<i8").tobytes())
            while batch is not None:
                lengths = np.empty(len(batch), np.int64)
                for i, text in enumerate(batch["text"]):
                    lengths[i] = tokens.write(encoder.encode(text) + end) // encoder.width
                ends = size + np.cumsum(lengths)
                offsets.write(ends.astype("<i8").tobytes())
                ids.write(batch["doc_id"].to_numpy("<i8").tobytes())
                size, count = int(ends[-1]), count + len(batch)
                batch = next(batches, None)
        yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "file": [f"{folder}/{name}"],
                            "width": [encoder.width], "documents": [count], "tokens": [size]})

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    order = ["doc_id", F.xxhash64("text")]
    parts = stored(
        documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"), text.alias("text"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInPandas(write, "part int, file string, width int, documents long, tokens long"), "token-parts")
    # One row for each file, so this window stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(
        "file", "width", "documents", "tokens",
        F.coalesce(F.sum("documents").over(before), F.lit(0)).alias("first_document"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token"))


def _mapped(uri: str, kind: str) -> np.ndarray:
    """A file's integers: memory-mapped from a mounted folder, else read from its store."""
    store, path = fs.FileSystem.from_uri(uri)
    if not store.get_file_info(path).size:
        return np.zeros(0, kind)
    source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
    return np.frombuffer(source.read_buffer(), kind)


def read_token_files(parts: DataFrame, rows_at_once: int = 1_000, tokens_at_once: int = 4_000_000) -> DataFrame:
    """Every document of the files of :func:`write_token_files`.

    Returns ``doc_id``, ``position`` (documents before it), ``start`` (ids before
    it in the whole corpus) and ``ids``, its ids as little-endian unsigned 32-bit
    integers. Each task maps the files of one part.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (row for batch in batches for row in batch.itertuples()):
            tokens = _mapped(f"{part.file}.tokens", f"<u{part.width}")
            offsets = _mapped(f"{part.file}.offsets", "<i8")
            ids = _mapped(f"{part.file}.documents", "<i8")
            at = 0
            while at < len(ids):
                full = int(np.searchsorted(offsets, offsets[at] + tokens_at_once))
                to = min(at + rows_at_once, max(full - 1, at + 1), len(ids))
                yield pd.DataFrame({
                    "doc_id": pd.array(np.where(ids[at:to] == NO_ID, 0, ids[at:to]), "Int64").copy(),
                    "known": ids[at:to] != NO_ID,
                    "position": part.first_document + np.arange(at, to),
                    "start": part.first_token + offsets[at:to],
                    "ids": [tokens[a:b].astype("<u4").tobytes() for a, b in zip(offsets[at:to], offsets[at + 1:to + 1])]})
                at = to

    dealt = parts.repartition(max(1, parts.count()))
    return (dealt.mapInPandas(read, "doc_id long, known boolean, position long, start long, ids binary")
            .withColumn("doc_id", F.when(F.col("known"), F.col("doc_id"))).drop("known"))
