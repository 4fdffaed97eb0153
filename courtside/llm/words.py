"""Vectorised hashes of words and word shingles.

Words are the longest runs of ASCII letters, digits and non-ASCII bytes, with A to Z in lower
case. Every word gets a 64-bit hash by which it is compared."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    hashes: np.ndarray  # of all words, text after text
    texts: np.ndarray  # for each word the number of its text
    starts: np.ndarray  # first byte of each word, from the start of its text
    ends: np.ndarray


def byte_values() -> np.ndarray:
    """0 for bytes between words, else a number for the byte with its case folded."""
    values = np.arange(1, 257, dtype=np.uint64)
    values[ord("A") + 1 - 1 : ord("Z") + 1] += np.uint64(32)
    word = np.zeros(256, bool)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        word[first : last + 1] = True
    return np.where(word, values, np.uint64(0))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def words_of(texts: list[bytes]) -> Words:
    """The words of many texts, hashed in one pass over their bytes."""
    joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    values = byte_values()[joined]
    edges = np.flatnonzero(np.diff((values != 0).view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    number = np.searchsorted(text_starts, starts, "right") - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, len(values)), dtype=np.uint64)])
    inverse = powers(pow(BASE, -1, 1 << 64), len(values) + 1)
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, number, starts - text_starts[number], ends - text_starts[number])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the position of each run's
    first word among all words."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(powers(BASE, size + 1)[1:]):
        total += words.hashes[i : i + n] * factor
    first = np.flatnonzero(words.texts[:n] == words.texts[size - 1 :])
    return mixed(total[first]), first
