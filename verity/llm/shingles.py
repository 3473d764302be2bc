"""Word shingles as 64-bit hashes, the same on every machine."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)


def windows(words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of each run of ``size`` words, in order; none if there are fewer words."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs = (runs ^ (runs >> np.uint64(29))) * _MIX + hashes[k : k + n]
    return runs


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text, sorted.  Words are split at ASCII white
    space; a text of one to four words is one shingle, one without words has none."""
    words = (text or "").encode().split()
    return np.unique(windows(words, min(SHINGLE_WORDS, len(words)) or 1))
