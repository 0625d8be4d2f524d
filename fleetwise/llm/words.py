"""Words of a text as arrays of 64-bit hashes, for work inside Spark tasks.

Words are what stands between ASCII white space, with A-Z lower-cased and all
other characters kept. Hashing runs over the bytes of the text as whole NumPy
arrays, a piece of about a megabyte at a time, so memory doesn't follow the
length of a text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
PIECE = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lower_ascii(text: str | None) -> bytes:
    return (text or "").encode().translate(LOWER)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64."""
    h = (h ^ (h >> np.uint64(30))) * _M1
    h = (h ^ (h >> np.uint64(27))) * _M2
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _piece_hashes(piece: np.ndarray) -> np.ndarray:
    space = np.concatenate(([True], _IS_SPACE[piece], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(20, len(piece).bit_length()))
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(_CODES[piece] * up[: len(piece)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word, in order; equal words have equal hashes."""
    data, found, start = lower_ascii(text), [], 0
    while start < len(data):
        cut = _SPACE.search(data, start + PIECE)
        end = cut.start() if cut else len(data)
        found.append(_piece_hashes(np.frombuffer(data, np.uint8, end - start, start)))
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of every run of `size` words.

    A text of fewer words gives one hash for all of them, a text without words none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    up, _ = _powers(1 << 20)
    runs = words[: len(words) - size + 1] + np.uint64(size)
    for i in range(1, size):
        runs += words[i : len(words) - size + 1 + i] * up[i]
    return distinct(mix(runs))
