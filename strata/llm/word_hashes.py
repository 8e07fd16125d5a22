"""Hash all words of a text at once.

A word's hash is a polynomial over its bytes, taken from running sums, so numpy
hashes every word of a piece of text in a few passes.  The pieces have a fixed
size and words may span them, so memory does not grow with a word's length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes hashed at once.
PIECE = 1 << 17
#: A random odd number for each byte.
CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse, as many as a piece has bytes."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        run = np.full(PIECE + 1, base, np.uint64)
        run[0] = 1
        out.append(np.multiply.accumulate(run))
    return out[0], out[1]


def byte_set(*allowed: int) -> np.ndarray:
    """A table that says of each byte whether it belongs to words."""
    table = np.zeros(256, bool)
    table[list(allowed)] = True
    return table


def hash_words(raw: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash (never 0), first byte and end of each word: a longest run of bytes that ``is_word`` allows."""
    power, inverse = _powers()
    hashes, starts, stops = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at in range(0, len(raw), PIECE):
        piece = raw[at : at + PIECE]
        inside = np.zeros(len(piece) + 2, np.int8)
        inside[1:-1] = is_word[piece]
        change = np.flatnonzero(np.diff(inside))
        start, stop = change[::2], change[1::2]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(CODES[piece] * power[: len(piece)], out=sums[1:])
        value = (sums[stop] - sums[start]) * inverse[start]
        if len(start) and start[0] == 0 and len(stops[-1]) and stops[-1][-1] == at:  # goes on from the last piece
            length = int(at - starts[-1][-1])
            hashes[-1][-1:] += value[:1] * np.uint64(pow(BASE, length, 1 << 64))
            stops[-1][-1] = at + stop[0]
            value, start, stop = value[1:], start[1:], stop[1:]
        if len(value):
            hashes.append(value)
            starts.append(start + at)
            stops.append(stop + at)
    value = np.concatenate(hashes)
    value ^= value >> np.uint64(31)
    return np.maximum(value, np.uint64(1)), np.concatenate(starts), np.concatenate(stops)
