"""Texts as arrays of word hashes, and Karp-Rabin hashes of word windows."""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED_WORDS = 200_000


class WordHashes(dict):
    """Callable text -> 64-bit hashes of its lower-cased words; remembers a bounded number of words."""

    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = WORD.findall((text or "").lower())
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every window of ``width`` words; empty if there are fewer words."""
    n = len(words) - width + 1
    if n < 1:
        return np.empty(0, np.uint64)
    found = words[:n].copy()
    for i in range(1, width):
        found *= BASE
        found += words[i:i + n]
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))
