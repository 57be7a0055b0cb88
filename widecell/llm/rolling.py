"""Hashes of any stretch of a text in constant time, from one pass over its bytes."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers 0 to n of the base, and of its inverse modulo 2**64."""
    global _powers
    while _powers.shape[1] <= n:
        size = _powers.shape[1]
        step = np.array([[pow(b, size, 1 << 64)] for b in (_BASE, pow(_BASE, -1, 1 << 64))], np.uint64)
        _powers = np.concatenate([_powers, _powers * step], axis=1)
    return _powers


def prefix_sums(data: bytes) -> np.ndarray:
    """The polynomial hash of every prefix of ``data``."""
    values = _BYTES[np.frombuffer(data, np.uint8)] * _powers_to(len(data))[0, : len(data)]
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start up to its end."""
    return mixed((sums[ends] - sums[starts]) * _powers_to(len(sums))[1, starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """The numbers with their bits spread, so that order and remainders look random."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))
