"""Words of whole texts as 64-bit hashes, for jobs that compare or count them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_U = np.uint64
# Odd multipliers that keep the order of the hashes they combine.
STEP = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % 2**64 | 1 for i in range(16)], dtype=_U)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over all 64 (the finishing step of a common 64-bit hash)."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin and end.

    A-Z is read as a-z; words stand between spaces, tabs and line ends. A null text
    has no words.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    ends = np.asarray(split.offsets, dtype=np.int64)
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), dtype=_U, count=len(distinct))
    codes = np.asarray(coded.indices)
    # White space at either end of a text leaves an empty word.
    real = np.array([bool(w) for w in distinct], dtype=bool)[codes] if len(codes) else np.zeros(0, bool)
    before = np.concatenate(([0], np.cumsum(real)))
    return each[codes[real]], before[ends - ends[0]]


def combined(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` neighbouring hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=_U)
    total = np.zeros(n, dtype=_U)
    for i in range(width):
        total += mixed(hashes[i : i + n] + _U(i)) * STEP[i]
    return mixed(total)
