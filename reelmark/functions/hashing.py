"""Hashing numbers inside a task."""

import numpy as np


def splitmix64_hash(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit numbers: the finaliser of SplitMix64 (Steele, Lea and Flood, 2014)."""
    hashes = numbers.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes
