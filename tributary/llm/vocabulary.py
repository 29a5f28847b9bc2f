"""Fast use of public tokenizer files: pieces between spaces are encoded once and remembered."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A memory of pieces is emptied when it holds this many characters.
REMEMBERED_CHARS = 12_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Memory(dict):
    """Results of ``encode_new`` (a list of pieces to a list of results) by piece."""

    def __init__(self, encode_new: Callable[[list[str]], Iterable]):
        super().__init__()
        self.encode_new, self.chars = encode_new, 0

    def learn(self, pieces: Iterable[str]) -> None:
        new = [p for p in set(pieces) if p not in self]
        if self.chars > REMEMBERED_CHARS:
            self.clear()
            self.chars = 0
            new = list(set(pieces))
        self.chars += sum(map(len, new))
        self.update(zip(new, self.encode_new(new)))


@lru_cache(2)
def load(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


def _letters_of_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable letter; this maps letters back."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(2)
def byte_encoder(path: str) -> tuple[Callable[[str], np.ndarray], int]:
    """An encoder of text to token ids for a byte-level vocabulary file, and the vocabulary's size.

    Gives the ids of the ``tokenizers`` library without added special tokens: special strings
    inside a text become their own id. Ids come as little-endian unsigned 32-bit integers.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = _letters_of_bytes()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, k)): v for k, v in spec["model"]["vocab"].items() if k not in special}
    encoding = tiktoken.Encoding("corpus", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")
        except ValueError:
            # Its pattern gives up on very long white space; the slower library does not.
            return np.array(load(path).encode(text, add_special_tokens=False).ids, "<u4")

    return encode, max([*ranks.values(), *special.values()]) + 1
