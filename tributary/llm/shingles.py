"""Word shingles of many texts at once, as sorted sets of 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. All texts of a
batch are hashed in one pass over their joined UTF-8 bytes: a word's hash is the difference of
two prefix sums of a polynomial, so no word is ever made into a Python object.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
# Texts are hashed in groups of about this many bytes, which bounds the working arrays.
GROUP_BYTES = 250_000


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


_BYTE_VALUES = _byte_values()
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    known = _known_powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= 2 * GROUP_BYTES:
            _known_powers[int(base)] = known
    return known[:n]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte's position of every word in UTF-8 text.

    Long data is hashed in pieces cut at white space.
    """
    found, begin = [], 0
    while len(data) - begin > 2 * GROUP_BYTES and (space := _SPACE.search(data, begin + GROUP_BYTES)):
        found.append(_hashed(data[begin : space.start()], begin))
        begin = space.start()
    found.append(_hashed(data[begin:], begin))
    return tuple(map(np.concatenate, zip(*found)))


def _hashed(data: bytes, begin: int) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(data, dtype=np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    space = np.concatenate(([True], _IS_SPACE[raw], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * _powers(_BASE, len(raw)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(raw))[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), starts + begin


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` words; the whole sequence as one when it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        out = mix(out * _BASE + words[i : i + n])
    return out


def grouped(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """Texts as UTF-8, in groups of bounded size; a null text is an empty one."""
    group, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if group and size + len(data) > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield group


def shingle_sets(texts: Iterable[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingle hashes in rising order."""
    for group in grouped(texts):
        lengths = np.fromiter((len(t) + 1 for t in group), np.int64, len(group))
        words, starts = word_hashes(b" ".join(group))
        bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            yield np.unique(shingle_hashes(words[lo:hi], size))
