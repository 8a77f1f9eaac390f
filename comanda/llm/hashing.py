"""Hashes of many stretches of a byte string at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones((2, 1), dtype=np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    """Powers 0 to ``n`` of the base and of its inverse, modulo 2**64; kept for the next call."""
    global _powers
    if _powers.shape[1] <= n:
        steps = np.ones((2, max(n + 1, 2 * _powers.shape[1])), dtype=np.uint64)
        steps[:, 1:] = [[_BASE], [_INVERSE]]
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashed:
    """A byte string whose stretches can be hashed in constant time each. Equal stretches have equal hashes anywhere."""

    def __init__(self, data: bytes) -> None:
        powers = _powers_up_to(len(data))
        self.inverse = powers[1]
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * powers[0, : len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of each window of ``length`` bytes, by its start."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length : length + n] - self.sums[:n]) * self.inverse[:n])
