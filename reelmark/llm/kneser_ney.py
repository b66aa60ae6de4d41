"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), stored in sorted hash arrays.

Characters are UTF-16 code units. Each n-gram is packed into a 64-bit integer with its last character in the
highest bits, so a right shift drops the first character.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmark.functions.hashing import splitmix64_hash
from reelmark.llm.arrays import lengths_to_offsets

ORDER = 4
CHARACTER_BITS = 16
DISCOUNT = 0.75

# Unicode noncharacters used as start-of-text padding and the end-of-text marker.
_BEFORE, _END = "\ufffe" * (ORDER - 1), "\uffff"


def extract_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character and end marker of the lowercased texts, plus per-text offsets."""
    ngrams = []
    for text in texts.to_pylist():
        encoded = f"{_BEFORE}{(text or '').lower()}{_END}".encode("utf-16-le")
        ngrams.append(
            np.ndarray(len(encoded) // 2 - ORDER + 1, "<i8", encoded, strides=2)
        )
    return np.concatenate(ngrams), lengths_to_offsets(
        [len(text_ngrams) for text_ngrams in ngrams]
    )


class HashArray(NamedTuple):
    """A lookup table whose 64-bit keys are stored as sorted, collision-free hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a table that maps unique ``keys`` to ``values``."""
        hashes = splitmix64_hash(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order])

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up each key by binary search, returning ``default`` for missing keys."""
        if not len(self.hashes):
            return np.full(len(keys), default)
        hashes = splitmix64_hash(keys)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class Level(NamedTuple):
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``left_over``) for one order."""

    shares: HashArray
    left_over: HashArray

    @classmethod
    def of(
        cls,
        order: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        context_totals: np.ndarray,
    ) -> "Level":
        """Build a level from n-gram counts and context totals. The mass of pruned n-grams goes to the lower order."""
        probs = (counts - DISCOUNT) / context_totals
        contexts, context_idx = np.unique(
            _extract_contexts(ngrams, order), return_inverse=True
        )
        return cls(
            HashArray.of(ngrams, probs),
            HashArray.of(contexts, 1 - np.bincount(context_idx, probs)),
        )


def compute_ngram_probabilities(levels: list[Level], ngrams: np.ndarray) -> np.ndarray:
    """Return P(last character | context) for each n-gram. ``levels`` must run from lowest to highest order."""
    interpolated = np.full(len(ngrams), 2.0**-CHARACTER_BITS)
    for order, level in enumerate(levels, 1):
        suffixes = ngrams.view(np.uint64) >> CHARACTER_BITS * (ORDER - order)
        interpolated *= level.left_over.get(_extract_contexts(suffixes, order), 1.0)
        interpolated += level.shares.get(suffixes, 0.0)
    return interpolated


def _extract_contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & ((1 << CHARACTER_BITS * (order - 1)) - 1)
