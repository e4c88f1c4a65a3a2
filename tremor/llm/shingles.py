"""Word shingles of a text as sorted 64-bit hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=4)
def _powers(count: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(count, _BASE))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word, A to Z in lower case; words end at ASCII white space."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
    letter = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    sizes = edges[1::2] - edges[::2]
    if not len(sizes):
        return np.empty(0, np.uint64)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(starts[-1] + sizes[-1]) - np.repeat(starts, sizes)
    powers = _powers(1 << int(sizes.max()).bit_length())
    sums = np.add.reduceat((data[letter] + np.uint64(1)) * powers[place], starts)
    return (sums ^ (sums >> np.uint64(32))) * _MIX


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Distinct runs of ``width`` words, sorted; a text of fewer words is one run, no words give none."""
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return words
    runs = words[: len(words) - width + 1].copy()
    for i in range(1, width):
        runs = (runs ^ (runs >> np.uint64(29))) * _BASE + words[i: len(words) - width + 1 + i]
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
