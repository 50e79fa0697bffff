"""Toxic words are learned whatever share of the sample is toxic."""

from __future__ import annotations

import random

import pytest

pytest.importorskip("rivulet.llm")

from rivulet.llm.toxicity import train_dictionaries


@pytest.mark.parametrize("n_toxic, n_ordinary", [(40, 400), (200, 200), (400, 100)])
def test_telling_words_at_any_class_share(n_toxic, n_ordinary):
    rng = random.Random(7)
    plain = ["".join(rng.choice("aeioustrnl") for _ in range(6)) for _ in range(200)]
    marks = ["zzgrub", "qqvile"]  # made-up abuse
    ordinary = [" ".join(rng.choices(plain, k=40)) for _ in range(n_ordinary)]
    toxic = [" ".join(rng.sample(rng.choices(plain, k=36) + marks * 2, 40)) for _ in range(n_toxic)]
    common, extra = train_dictionaries(toxic, ordinary)
    added = extra[len(common):].decode().split()
    assert set(marks) <= set(added) and len(added) < 10
