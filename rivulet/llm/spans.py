"""Words, lines and character classes of many texts at once.

A :class:`TextBlock` holds the texts of an Arrow column as one byte array.  A
running sum of ``code[byte] * BASE**position`` gives the 64-bit hash of any span
of bytes in constant time, so words, lines and runs of words are compared
without creating a Python object for each.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)
_CODES = np.random.default_rng(20_240_229).integers(1, 2**63, 256, "u8") | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype="u1")
_FOLD[65:91] += 32


@functools.lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        factors = np.full(1 << bits, base, "u8")
        factors[0] = 1
        out.append(np.cumprod(factors, dtype="u8"))
    return out[0], out[1]


class TextBlock:
    """``fold`` lower-cases A-Z.  A null text counts as an empty one."""

    def __init__(self, texts: pa.Array, fold: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, "i8")[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", "u1")[offsets[0]:offsets[-1]]
        self.n = len(texts)
        self.offsets = offsets - offsets[0]
        self.data = _FOLD[data] if fold else data
        self._powers = _powers(max(20, int(len(data)).bit_length()))
        self._sums = np.zeros(len(data) + 1, "u8")
        np.cumsum(_CODES[self.data] * self._powers[0][:len(data)], out=self._sums[1:])
        self.starts, self.ends = self._words()
        self.doc = np.searchsorted(self.offsets, self.starts, "right") - 1
        self.n_words = np.bincount(self.doc, minlength=self.n)

    def _words(self) -> tuple[np.ndarray, np.ndarray]:
        gap = np.ones(len(self.data) + 1, bool)
        gap[:-1] = _SPACE[self.data]
        inner = ~gap[:-1]
        begins, ends = inner.copy(), inner.copy()
        begins[1:] &= gap[:-2]
        ends[:] &= gap[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        begins[edges] = inner[edges]
        ends[edges - 1] = inner[edges - 1]
        return np.flatnonzero(begins), np.flatnonzero(ends) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each span of bytes."""
        h = (self._sums[ends] - self._sums[starts]) * self._powers[1][starts]
        return (h ^ h >> np.uint64(29)) * _STEP

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        words = self.hashes(self.starts, self.ends)
        n = max(0, len(words) - size + 1)
        first = np.flatnonzero(self.doc[:n] == self.doc[size - 1:])
        h = np.zeros(len(first), "u8")
        for i in range(size):
            h = (h ^ h >> np.uint64(31)) * _STEP + words[first + i]
        return first, (h ^ h >> np.uint64(32)) * _STEP

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        r"""Text number, start and end of every ``\n``-split line that has a word."""
        breaks = np.flatnonzero(self.data == 10)
        cuts = np.unique(np.concatenate([breaks + 1, self.offsets]))
        holds = np.unique(np.searchsorted(cuts, self.starts, "right") - 1)
        starts = cuts[holds]
        ends = cuts[np.minimum(holds + 1, len(cuts) - 1)]
        ends = ends - ((self.data[ends - 1] == 10) if len(ends) else 0)
        return np.searchsorted(self.offsets, starts, "right") - 1, starts, ends

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        sums = np.zeros(len(mask) + 1, "i8")
        np.cumsum(mask, out=sums[1:])
        return np.diff(sums[self.offsets])


def repeated(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur more than once in their text, and which of them occur before."""
    order = np.lexsort((hashes, doc)) if len(doc) else np.zeros(0, "i8")
    same = np.zeros(len(doc) + 1, bool)
    same[1:-1] = (doc[order][1:] == doc[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    many, later = np.zeros(len(doc), bool), np.zeros(len(doc), bool)
    many[order] = same[:-1] | same[1:]
    later[order] = same[:-1]
    return many, later
