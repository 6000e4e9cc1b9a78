"""Vectorised word codes and hashed text features for the trained classifiers."""

from __future__ import annotations

import numpy as np

# ASCII letters and digits, and every byte of a non-ASCII character, belong to words.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_CLASS = np.array([0 if b >= 128 else 1 if chr(b).isalpha() else 2 if chr(b).isdigit()
                   else 3 if b == 10 else 4 if b <= 32 else 5 for b in range(256)], np.uint8)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
BUCKETS = 4096
DENSE = 12


def word_codes(text: str | None) -> np.ndarray:
    """Hash codes of the lower-cased words of ``text``, in order: shape (words, 3).

    The columns stand for the whole word and its first four and six bytes, so
    that inflected forms share codes. A word shorter than a prefix has code 0
    there.
    """
    data = b" " * 8 + (text or "").lower().encode("utf-8", "replace") + b" " * 9
    inside = _IN_WORD[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    length = ends - starts
    head = eight[starts] & _KEEP[np.minimum(length, 8)]
    tail = np.where(length > 8, eight[ends - 8], 0).astype(np.uint64)
    whole = (head ^ (tail * _ODD[1]) ^ (length.astype(np.uint64) << np.uint64(40))) * _ODD[0]
    codes = np.empty((len(starts), 3), np.uint64)
    codes[:, 0] = whole ^ (whole >> np.uint64(31))
    for column, size in ((1, 4), (2, 6)):
        code = ((head & _KEEP[size]) + np.uint64(size)) * _ODD[2]
        codes[:, column] = np.where(length > size, code ^ (code >> np.uint64(29)), 0)
    return codes


class CodeTable:
    """Maps 64-bit codes to small row numbers; codes it does not hold give row 0."""

    def __init__(self, codes: np.ndarray, slots: int = 1 << 18):
        """``codes``: distinct codes, most important first. Where two want one slot, the first stays."""
        self.mask = np.uint64(slots - 1)
        self.tags, self.rows = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
        slot = (codes & self.mask).astype(np.int64)[::-1]
        self.tags[slot] = codes[::-1]
        self.rows[slot] = np.arange(len(codes), 0, -1)

    def find(self, codes: np.ndarray) -> np.ndarray:
        slot = (codes & self.mask).astype(np.int64)
        return np.where(self.tags[slot] == codes, self.rows[slot], 0)


def text_features(text: str | None) -> np.ndarray:
    """Feature vector of a whole text: shares of hashed words and of character classes, and its shape.

    The shape is the share of the commonest mark and of capitals, the length, and how
    varied the words are and how often one follows itself.

    An empty or null text gives all zeros.
    """
    out = np.zeros(BUCKETS + DENSE, np.float32)
    if not text:
        return out
    codes = word_codes(text)[:, 0]
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if len(codes):
        out[:BUCKETS] = np.sqrt(np.bincount((codes >> np.uint64(40)).astype(np.int64) % BUCKETS,
                                            minlength=BUCKETS) / len(codes))
    shares = np.bincount(_CLASS[raw], minlength=6) / len(raw)
    bytes_ = np.bincount(raw, minlength=256)
    out[BUCKETS:] = [*np.sqrt(shares), np.sqrt(bytes_[_MARKS].max() / len(raw)),
                     np.sqrt(bytes_[65:91].sum() / max(bytes_[65:91].sum() + bytes_[97:123].sum(), 1)),
                     np.log1p(len(codes)) / 10, len(codes) / len(raw), len(np.unique(codes)) / max(len(codes), 1),
                     (codes[1:] == codes[:-1]).mean() if len(codes) > 1 else 0]
    return out
