"""Words and shingles as 64-bit hashes, for work on numpy arrays inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

SPREAD = np.uint64(0x9E3779B97F4A7C15)
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit permutation of every item."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def ascii_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case; other letters keep their case."""
    return text.encode().lower().split() if text else []


class WordHashes(dict):
    """Hash of each word, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 250_000:  # some 40 MB
            self.clear()
        self[word] = got = xxhash.xxh3_64_intdigest(word)
        return got

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.array([self[w] for w in words], np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of runs of ``size`` words; a shorter text counts as one run, an empty one has none."""
    if not len(words):
        return words
    runs = max(1, len(words) - size + 1)
    joined = np.zeros(runs, np.uint64)
    for k in range(min(size, len(words))):
        joined = mixed(joined * SPREAD + words[k : k + runs] + np.uint64(1))
    return np.unique(joined)
