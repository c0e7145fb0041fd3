"""Sets of hashed word shingles, and keys that similar sets are bound to share.

Words are maximal runs of bytes other than ASCII white space, with A-Z lower-cased. A set
holds 64-bit hashes; two different shingles collide with a probability of about 5e-20.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from xxhash import xxh3_64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles of `words` words.

    A text with fewer words is one shingle as a whole; one without words gives an empty set.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    count = len(tokens) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = mix(out + hashes[i:i + count])
    return np.unique(out)


@lru_cache(maxsize=16)
def _size_classes(percent: int) -> np.ndarray:
    """Least set size of each class; sets that link lie in the same or adjacent classes."""
    low = [1]
    while low[-1] < 2 ** 40:
        low.append(100 * low[-1] // percent + 1)
    return np.array(low)


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two sets with a Jaccard similarity of `percent`/100 share one.

    The hash range is cut into parts, a few more than two such sets can have differing
    shingles, so most parts hold the same shingles in both. A key stands for the contents of
    a part. With parts ranked by how much they hold, the fullest of each set, one more than
    the allowed differences, have a part in common. Each set is cut as its own size class
    asks and as the next larger class does.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, np.uint64)
    low = _size_classes(percent)
    own = int(np.searchsorted(low, size, side="right")) - 1
    scrambled = mix(shingles)
    allowed = (100 - percent) * size // percent
    keys = []
    for cls in (own, own + 1):
        largest = int(low[cls + 1]) - 1
        parts = (100 - percent) * largest // percent * 6 // 5 + 1
        part = (shingles >> np.uint64(11)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        ends = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(scrambled[order], dtype=np.uint64)])
        content = sums[ends[1:]] - sums[ends[:-1]]
        key = mix(content + mix(np.arange(parts, dtype=np.uint64) + np.uint64(cls << 40)))
        keys.append(key[np.lexsort((key, ends[:-1] - ends[1:]))[:allowed + 1]])
    return np.concatenate(keys)
