"""Hashes of many stretches of one array at once, by prefix sums of a polynomial."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15


def scattered(values: np.ndarray) -> np.ndarray:
    """64-bit codes in which small or similar numbers differ in many bits."""
    out = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out


def powers(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class StretchHasher:
    """Gives equal stretches of codes equal 64-bit hashes, wherever they stand."""

    def __init__(self) -> None:
        self.up = powers(BASE, 1)
        self.down = powers(pow(BASE, -1, 1 << 64), 1)

    def __call__(self, codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The hash of codes[start:stop] for each pair; the base is odd, so it has an inverse."""
        if len(self.up) <= len(codes):
            self.up = powers(BASE, len(codes) + 1)
            self.down = powers(pow(BASE, -1, 1 << 64), len(codes) + 1)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.up[:len(codes)], out=sums[1:])
        return (sums[stops] - sums[starts]) * self.down[starts]
