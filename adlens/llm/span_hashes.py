"""64-bit hashes of many spans of one text at once, from prefix sums."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
_BYTES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype="uint64") | np.uint64(1)
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64, kept and grown as longer texts come."""
    if not _powers or len(_powers[0]) <= n:
        size = max(n + 1, 1 << 16)
        inverse = pow(BASE, -1, 1 << 64)
        _powers[:] = [np.append(np.uint64(1), np.full(size, b, dtype="uint64")).cumprod(dtype="uint64") for b in (BASE, inverse)]
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``data[start:end]`` for each pair; equal spans hash alike wherever they lie."""
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype="uint64")
    np.cumsum(_BYTES[np.frombuffer(data, dtype=np.uint8)] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype("uint64"))
