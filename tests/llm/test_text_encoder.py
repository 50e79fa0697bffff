"""Encoding texts by their distinct words."""

from __future__ import annotations

import os

import numpy as np
import pytest

tokenizers = pytest.importorskip("tokenizers")
tokens = pytest.importorskip("rivulet.llm.tokens")


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_punctuation_takes_no_room_in_the_dictionary(path):
    encoder = tokens.TextEncoder(path)
    encoder.encode(["The river, river. river! river?\nriver", "A river..."])
    assert set(encoder._known) == {"river", "\0river"}


def test_batches_with_few_words_or_zero_characters(path):
    encoder, library = tokens.TextEncoder(path), tokenizers.Tokenizer.from_file(path)
    for texts in ([], [None, ""], ["one"], ["a\0b c\nd \0e", "a\nb c, ", "one", None, "c,\nb "]):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == \
            [library.encode(t or "", add_special_tokens=False).ids for t in texts]
