"""Vectorized hashing of NumPy integer arrays, for code that runs on executors."""

import numpy as np

# The increment, shifts and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers to pseudo-random unsigned 64-bit values. Distinct inputs never collide."""
    hashes = values.astype(np.uint64) + np.uint64((seed + 1) * _INCREMENT % 2**64)
    for shift, multiplier in _ROUNDS:
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes
