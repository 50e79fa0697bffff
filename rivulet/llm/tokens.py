"""Token ids of whole texts, encoding each distinct word once per worker.

Byte-pair merges never cross the space or line break before a word, so a text's
ids are the ids of its words, one after another.  Natural text repeats its words,
and the library's merging is far slower than a dictionary lookup.  A batch of texts
is cut into words as one Arrow column, so each distinct word is looked up once a
batch.  The few texts where a cut could fall inside a run of white space are encoded
whole.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space that has white space both before it and after it (or the text's end).
_UNSAFE = re.compile(r" (?<=\s )(?:\s|$)")
#: A line break between two words; it stays with the second one.
_BREAK = re.compile(r"\n(?<=\S\n)(?=\S)")
#: Stands for that line break; a text that holds this character is encoded whole.
_NEWLINE = "\0"
#: ASCII punctuation, which no tokenizer merges with the word before it.
_PUNCTUATION = "!\"#$%&'()*+,-./:;=>?@[\\]^_`{|}~"
_SEPARATOR = "<|endoftext|>"


def _spaced(word: str) -> str:
    """A word with what stood before it in the text."""
    return "\n" + word[1:] if word.startswith(_NEWLINE) else " " + word


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids without special tokens.

    A special token's string within a text is ordinary text.  ``max_words``
    bounds the memory of the dictionary, not what is encoded: a full dictionary
    keeps the three quarters it met first, where the frequent words are.
    """

    def __init__(self, path: str, max_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._end = self._tokenizer.token_to_id(_SEPARATOR)
        vocabulary = self._tokenizer.get_vocab()
        self.terminals = max(vocabulary.values()) + 1
        # A byte-level token that holds a space or line break starts a word; others may mark a word's end.
        marks = np.zeros((2, self.terminals), bool)
        for token, i in vocabulary.items():
            marks[:, i] = token.startswith(("\u0120", "\u010a")), token.endswith("</w>")
        self._closes = marks[1]
        self._opens = None if self._closes.any() else marks[0]
        self._known: dict[str, bytes] = {}
        self._ends = {"": b""}
        self._max_words = max_words

    def _whole(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def _learn(self, words: list[str]) -> list[bytes]:
        """Ids of words that the dictionary lacks, encoding many at a time.

        Punctuation after a word is encoded apart, and only the word before it is kept.
        """
        known, stems, ends = self._known, [], []
        plain, other = {}, []
        for w in words:
            stem = w.rstrip(_PUNCTUATION)
            if len(w) - len(stem) <= 4 and stem.lstrip(_NEWLINE).isalpha():
                if stem not in known:
                    plain[stem] = None
            else:
                stem = w
                if "<" in w or not w:
                    known[w] = self._whole(_spaced(w))
                else:
                    other.append(w)
            stems.append(stem)
            ends.append(w[len(stem):])
        plain = list(plain)
        for i in range(0, len(plain), 500):
            group = plain[i:i + 500]
            ids = self._ids((" " + " ".join(group)).replace(" " + _NEWLINE, "\n"))
            if self._opens is not None:
                starts = np.flatnonzero(self._opens[ids])
            else:
                starts = np.append(0, np.flatnonzero(self._closes[ids]) + 1)[:-1]
            if len(starts) == len(group):
                self._store(group, ids, starts, np.append(starts[1:], len(ids)))
            else:
                other += group
        for i in range(0, len(other), 500):
            group = other[i:i + 500]
            ids = self._ids(_SEPARATOR.join(map(_spaced, group)), separated=True)
            cuts = np.flatnonzero(ids == self._end)
            self._store(group, ids, np.append(0, cuts + 1), np.append(cuts, len(ids)))
        for end in set(ends).difference(self._ends):
            self._ends[end] = self._whole(end)
        return [known[stem] + self._ends[end] for stem, end in zip(stems, ends)]

    def _ids(self, text: str, separated: bool = False) -> np.ndarray:
        self._tokenizer.encode_special_tokens = not separated
        # This call leaves out the offsets in the text, which nothing here needs.
        return np.asarray(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _store(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data = ids.tobytes()
        self._known.update(zip(words, (data[a:b] for a, b in zip((4 * starts).tolist(),
                                                                 (4 * ends).tolist()))))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text; a null counts as an empty text."""
        parts = [_BREAK.sub(" " + _NEWLINE, t).partition(" ")
                 if t and _NEWLINE not in t and not _UNSAFE.search(t) else None for t in texts]
        # A text without a space has no words after its first; one that ends in a space has an empty one.
        words = pc.split_pattern(pa.array([p[2] if p and p[1] else None for p in parts], pa.large_string()), " ")
        found = words.flatten().dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > self._max_words:
            self._known = dict(islice(self._known.items(), self._max_words * 3 // 4))
        data = list(map(self._known.get, distinct))
        new = [i for i, ids in enumerate(data) if ids is None]
        for i, ids in zip(new, self._learn([distinct[i] for i in new])):
            data[i] = ids
        ids = pa.array(data, pa.large_binary()).take(found.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", pa.large_binary()))
        return [self._whole(p[0]) + rest if p else self._whole(t) if t else b""
                for t, p, rest in zip(texts, parts, joined.to_pylist())]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; it outlives a task."""
    return TextEncoder(path)
