"""Word shingles as 64-bit hashes, the same in every process."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
CACHED_WORDS = 100_000


def scramble(x: np.ndarray) -> np.ndarray:
    """Spreads the information of every bit over all 64 (the finishing step of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


FACTORS = scramble(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


class WordHashes(dict):
    """Hashes of words, remembered within a fixed bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the words of a text: A to Z in lower case, split at ASCII white space."""
        words = (text or "").encode("utf-8", "replace").lower().split()
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def in_order(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of every run of ``size`` words; of all words together if there are fewer."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    total = words[:n] * FACTORS[0]
    for i in range(1, size):
        total = total + words[i : i + n] * FACTORS[i]
    return scramble(total)
