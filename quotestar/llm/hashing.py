"""Hashes of many stretches of a byte array at once, from running sums."""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@cache
def byte_codes() -> np.ndarray:
    """A fixed random number per byte value."""
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers, or more, of ``BASE`` and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 17)
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        _powers[:] = [np.cumprod(np.full(size, b)) for b in (BASE, inverse)]
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def running_sums(codes: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * powers(len(codes))[0][:len(codes)])))


def stretches(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each stretch, the same wherever it stands."""
    return mixed((sums[end] - sums[begin]) * powers(len(sums))[1][begin])
