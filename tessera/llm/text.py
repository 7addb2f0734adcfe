"""Word and character hashes of whole texts, computed with NumPy.

Words are maximal runs of bytes outside space, tab, LF, VT, FF and CR.  All
hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

import numpy as np

SPACES = (9, 10, 11, 12, 13, 32)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_BLOCK = 1 << 20
_powers = {BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 … n−1 modulo 2^64, kept for the next call."""
    known = _powers[base]
    if known.size < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:n]


def _word_hashes(data: np.ndarray) -> np.ndarray:
    inside = np.zeros(data.size + 2, np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not start.size:
        return np.empty(0, np.uint64)
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, data.size), out=sums[1:])
    return mix((sums[end] - sums[start]) * powers(_INVERSE, data.size)[start])


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """One 64-bit hash for each word, in order; no words for null or blank text.

    Long texts are hashed in blocks cut at white space, so that working memory
    beyond the result is bounded by the block (or by the longest word).
    """
    raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
    data = np.frombuffer(raw, np.uint8)
    if data.size <= _BLOCK:
        return _word_hashes(data)
    parts, at = [], 0
    while at < data.size:
        end = at + _BLOCK
        while end < data.size:
            gaps = np.flatnonzero(IS_SPACE[data[end:end + _BLOCK]])
            if gaps.size:
                end += int(gaps[0])
                break
            end += _BLOCK
        parts.append(_word_hashes(data[at:end]))
        at = end
    return np.concatenate(parts)


def sequence_hash(items: np.ndarray) -> int:
    """One signed 64-bit hash for a whole non-empty sequence, equal to that of its only run of full length."""
    total = (items * powers(BASE, items.size)[::-1]).sum(dtype=np.uint64, keepdims=True)
    return int(mix(total).view(np.int64)[0])


def grams(items: np.ndarray, k: int) -> np.ndarray:
    """One hash for each run of ``k`` items; a shorter, non-empty sequence is one run."""
    if not items.size:
        return items
    k = min(k, items.size)
    n = items.size - k + 1
    out = items[:n].copy()
    for i in range(1, k):
        out *= np.uint64(BASE)
        out += items[i:i + n]
    return mix(out)
