"""Words of raw UTF-8 text as integers, and runs of words as 64-bit keys.

A word is a run of bytes other than space and the control characters
U+0009 to U+000D, which is how ``bytes.split()`` cuts.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordKeys(dict):
    """A 64-bit hash for each word, kept for the words seen lately.

    The memory is bounded: once ``limit`` words are held, it starts anew.
    """

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        key = self[word] = xxhash.xxh3_64_intdigest(word)
        return key

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit number (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(word_keys: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct keys of every ``size`` words in a row; a shorter text is one shingle."""
    n = len(word_keys)
    if n == 0:
        return word_keys
    width = min(size, n)
    keys = word_keys[: n - width + 1].copy()
    for i in range(1, width):
        keys = mix(keys * _MIX + word_keys[i : n - width + 1 + i])
    return np.unique(keys)
