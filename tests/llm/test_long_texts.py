"""Very long texts of awkward kinds: results equal those of the whole text, in time in proportion to its length."""

import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from tributary.llm import shingles
from tributary.llm.token_counts import spliced_count
from tributary.llm.vocabulary import byte_encoder, tokenizer_file

LONG = {
    "spaces": " " * 1_000_000 + "a",
    "lines": "\n" * 300_000,
    "one word": "ab" * 250_000,
    "no spaces": "".join(random.Random(1).choices("的一是不了人我在有他这中大来上国", k=200_000)),
    "marks": "!?" * 100_000,
}


@pytest.mark.parametrize("kind", LONG)
def test_byte_encoder_equals_the_library(kind):
    path = tokenizer_file("byte_bpe_50k.json")
    expected = Tokenizer.from_file(path).encode(LONG[kind], add_special_tokens=False).ids
    assert byte_encoder(path)[0](LONG[kind]).tolist() == expected


@pytest.mark.parametrize("kind", LONG)
def test_spliced_counts_equal_the_library(kind):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    start = time.time()
    expected = len(tokenizer.encode(LONG[kind], add_special_tokens=False).ids)
    whole = time.time() - start
    start = time.time()
    assert spliced_count(tokenizer, LONG[kind]) == expected
    assert time.time() - start < 20 * whole + 2


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    data = " ".join("".join(random.Random(i).choices("abcé", k=i % 7)) for i in range(3000)).encode()
    whole = shingles.word_hashes(data)
    monkeypatch.setattr(shingles, "GROUP_BYTES", 50)
    for a, b in zip(whole, shingles.word_hashes(data)):
        assert np.array_equal(a, b)
    assert len(shingles.word_hashes(b"x" * 1000)[0]) == 1
