"""Fill-in-the-middle training texts: a document's middle moves behind its suffix."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

# Bytes of text in one block of the tree.
BLOCK = 4_096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
RESULT = "text binary, n_units long, form string, prefix_chars long, middle_chars long"


class BlockTree:
    """Fenwick tree over fixed blocks of a text, with the units and code points that end in each.

    It finds where the k-th unit ends in a number of steps that grows with the
    logarithm of the text, and then reads one block.

    ``unit`` is a pattern over UTF-8 bytes whose matches, from left to right, are
    the units; without it a unit is one code point.
    """

    def __init__(self, text: bytes, unit: re.Pattern[bytes] | None = None):
        self.bytes = np.frombuffer(text, np.uint8)
        blocks = -(-len(text) // BLOCK)
        starts = np.arange(blocks) * BLOCK
        # A code point ends before the next byte that is not a continuation.
        self.last = np.ones(len(text), bool)
        self.last[:-1] = (self.bytes[1:] & 0xC0) != 0x80
        chars = np.add.reduceat(self.last, starts, dtype=np.int64) if blocks else np.zeros(0, np.int64)
        if unit is None:
            self.unit_ends, units = None, chars
        else:
            self.unit_ends = np.fromiter((m.end() for m in unit.finditer(text) if m.end() > m.start()), np.int64)
            units = np.bincount((self.unit_ends - 1) // BLOCK, minlength=blocks)
        self.tree = np.zeros((blocks + 1, 2), np.int64)
        self.tree[1:, 0], self.tree[1:, 1] = units, chars
        self.units, self.chars = (int(x) for x in self.tree.sum(axis=0))
        # Every node adds itself to its parent, level by level.
        step = 1
        while step <= blocks:
            children = np.arange(step, blocks + 1, 2 * step)
            children = children[children + step <= blocks]
            self.tree[children + step] += self.tree[children]
            step *= 2

    def end_of(self, count: int) -> tuple[int, int]:
        """Byte and code point at which unit number ``count`` ends; 0 is the start of the text."""
        if count <= 0:
            return 0, 0
        block, units, chars = 0, 0, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            to = block + step
            if to < len(self.tree) and units + self.tree[to, 0] < count:
                block, units, chars = to, units + int(self.tree[to, 0]), chars + int(self.tree[to, 1])
            step //= 2
        start = block * BLOCK
        inside = self.last[start:start + BLOCK]
        if self.unit_ends is None:
            end = start + int(np.flatnonzero(inside)[count - units - 1]) + 1
        else:
            end = int(self.unit_ends[count - 1])
        return end, chars + int(np.count_nonzero(inside[:end - start]))


def rearrange(text: bytes, draws: tuple[int, int, int, int],
              unit: re.Pattern[bytes] | None = None) -> tuple[bytes, int, str, int | None, int | None]:
    """One text's new form: its bytes, units, form, and code points of prefix and middle.

    The first two ``draws`` choose the cuts among all unit ends, the third
    whether the text stays ``plain``, the fourth between ``psm`` (prefix, suffix,
    middle) and ``spm`` (suffix, prefix, middle).
    """
    tree = BlockTree(text, unit)
    first, second, plain, order = draws
    prefix, suffix, middle = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or any(mark in text for mark in (prefix, suffix, middle)):
        return text, tree.units, "plain", None, None
    low, high = sorted((first % (tree.units + 1), second % (tree.units + 1)))
    (cut, chars), (end, chars_to_end) = tree.end_of(low), tree.end_of(high)
    head, inner, tail = text[:cut], text[cut:end], text[end:]
    if order % 100 < SUFFIX_FIRST_PERCENT:
        form, moved = "spm", (suffix, tail, prefix, head, middle, inner)
    else:
        form, moved = "psm", (prefix, head, suffix, tail, middle, inner)
    return b"".join(moved), tree.units, form, chars, chars_to_end - chars


def fill_in_middle(documents: DataFrame, seed: int = 1, unit: str | None = None) -> DataFrame:
    """``documents`` with ``text`` rearranged for learning to fill in a middle.

    Adds ``n_units``, ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars``
    and ``middle_chars`` (code points; null for ``plain``); other columns go.
    ``unit`` is a pattern of the units between which a text may be cut, matched
    over UTF-8 bytes; by default every code point is one. The draws come from a
    hash of ``seed`` and ``doc_id``, so a repeated row is cut in the same place
    and a null id counts as empty.

    Null and empty texts, a tenth of all others, and texts that already hold a
    marker stay as they are (null: empty). An empty table gives an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]
    pattern = re.compile(unit.encode()) if unit else None

    def rearranged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [rearrange(bytes(text), draws, pattern) for text, *draws in zip(
                batch["text"], *(batch[f"draw_{i}"].tolist() for i in range(4)))]
            out = pd.DataFrame(rows, columns=["text", "n_units", "form", "prefix_chars", "middle_chars"])
            yield out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"}).assign(doc_id=batch["doc_id"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    return (documents.select(F.col("doc_id").cast("long"), text, *draws)
            .mapInPandas(rearranged, f"doc_id long, {RESULT}").withColumn("text", F.col("text").cast("string")))


def restored_text(text: str, form: str) -> Column:
    """The document's own text, from the columns that :func:`fill_in_middle` made."""
    marked = F.col(text)
    middle = F.substring_index(marked, MIDDLE, -1)
    rest = F.substring_index(marked, MIDDLE, 1)
    # Each part ends where the next marker starts; markers are ASCII, three characters long.
    second = F.when(F.col(form) == "psm", F.lit(SUFFIX)).otherwise(F.lit(PREFIX))
    at = F.instr(rest, second)
    ahead = F.substring(rest, F.lit(4), at - 4)
    behind = F.substring(rest, at + 3, F.length(rest))
    return (F.when(F.col(form) == "plain", marked)
            .when(F.col(form) == "psm", F.concat(ahead, middle, behind))
            .otherwise(F.concat(behind, middle, ahead)))
