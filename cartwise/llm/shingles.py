"""Hashed word shingles of whole texts, computed with array arithmetic."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PIECE = 1 << 22
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: nearby inputs give unrelated outputs."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, for at least ``n`` places."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def word_hashes(text: str) -> np.ndarray:
    """One hash per word; words are runs without ASCII white space, A-Z lower-cased."""
    data = text.encode("utf-8", "surrogatepass").lower()
    parts, begin = [], 0
    while begin < len(data):  # long texts in pieces that end at white space
        end = min(begin + _PIECE, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        parts.append(_piece_hashes(np.frombuffer(data, np.uint8, end - begin, begin)))
        begin = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    edge = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data], [True]]).astype(np.int8)))
    first, last = edge[::2], edge[1::2]
    power, inverse = _power(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * power[:len(data)], dtype=np.uint64)])
    return mix((total[last] - total[first]) * inverse[first] + (last - first).astype(np.uint64))


def shingle_set(text: str | None, k: int) -> np.ndarray:
    """Sorted distinct hashes of the ``k``-word shingles of a text.

    A text with fewer words has its whole sequence as one shingle; without
    words the set is empty.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(k, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for j in range(width):
        total += words[j:len(words) - width + 1 + j] * _PLACE[j]
    return np.unique(mix(total))
