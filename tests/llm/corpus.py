"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, size string"
WORD = re.compile("[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows(seed: int = 1, n: int = 60) -> list[tuple]:
    """Random prose, exact and near copies, shared lines, and nulls; ``shard`` and ``size`` clash."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("aeioustrnlß") for _ in range(rng.randint(2, 8)))
                  for _ in range(300)]

    def prose(words: int) -> str:
        out = [rng.choice(vocabulary) for _ in range(words)]
        return "".join(w + rng.choice([" ", " ", " ", ", ", ".\n"]) for w in out).strip()

    texts: list[str | None] = [prose(rng.randint(1, 120)) for _ in range(n)]
    base = texts[0] + " " + prose(60)
    texts += [base] * 4
    for _ in range(12):
        words = base.split(" ")
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [f"{prose(9)}\n  All rights RESERVED \n{prose(5)}" for _ in range(12)]
    texts += [None, "", " ", "\n\n", "One", "one two", "ONE two", "a  b   c", " \t x\n \n y ",
              "don't <|endoftext|> stop", "é" * 50, "word " * 9000]
    return [(i * 7, t, None if i % 9 == 0 else "en", None if i % 11 == 0 else f"s{i % 4}", None,
             3, "x") for i, t in enumerate(texts)]
