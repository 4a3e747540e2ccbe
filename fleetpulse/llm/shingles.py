"""Hashed word shingles of whole texts, computed a batch at a time.

Words are runs of ASCII letters and digits and of any character outside
ASCII, in lower case. A shingle is five words in a row; a shorter text that
has words is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
WORDS_AT_ONCE = 1 << 17
TEXTS_AT_ONCE = 256
STEP = 0x9E3779B97F4A7C15
STEP_BACK = pow(STEP, -1, 1 << 64)

_is_word = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])
_byte_value = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(text: np.ndarray) -> np.ndarray:
    """One hash for each word of a text given as lower-case UTF-8 bytes."""
    edges = np.diff(np.concatenate(([False], _is_word[text], [False])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    out = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), WORDS_AT_ONCE):
        s, e = starts[i : i + WORDS_AT_ONCE], ends[i : i + WORDS_AT_ONCE]
        part = text[s[0] : e[-1]]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_byte_value[part] * powers(STEP, len(part)), dtype=np.uint64)))
        out[i : i + len(s)] = (sums[e - s[0]] - sums[s - s[0]]) * powers(STEP_BACK, len(part))[s - s[0]]
    return scramble(out)


def shingle_set(text: np.ndarray) -> np.ndarray:
    """Distinct shingle hashes of a text in ascending order; empty without words."""
    words = word_hashes(text)
    n = min(SHINGLE_WORDS, len(words))
    if not n:
        return words
    mixed = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        mixed = mixed * np.uint64(STEP) + words[i : i + len(mixed)]
    return np.unique(scramble(mixed))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Shingle set of each text of an Arrow column; NULL counts as empty."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        for text in pc.utf8_lower(texts.slice(at, TEXTS_AT_ONCE).cast(pa.large_string())).fill_null(""):
            yield shingle_set(np.frombuffer(text.as_buffer(), np.uint8))
