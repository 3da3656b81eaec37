"""Vectorized hashing of 64-bit values."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def draw(seeds: np.ndarray, counters: np.ndarray | int) -> np.ndarray:
    """Return the SplitMix64 output at index ``counters`` for each unsigned seed. Also usable as a hash of the pair."""
    values = seeds + (np.atleast_1d(counters).astype(np.uint64) + 1) * _INCREMENT
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)
