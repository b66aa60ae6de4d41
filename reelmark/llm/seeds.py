"""Minimizer seeds over word k-mers, used as lookup keys for text matching.

In each run of ``window`` consecutive k-mers, the one with the lowest hash is a seed (Schleimer, Wilkerson
and Aiken, 2003). Two texts with ``seed_words + window - 1`` consecutive words in common therefore share a
seed, although only about ``2 / (window + 1)`` of the k-mers are retained.
"""

import numpy as np

from reelmark.functions.hashing import splitmix64_hash
from reelmark.llm.arrays import run_start_mask, expand_segment_indices


def compute_minimizers(
    word_hashes: np.ndarray, bounds: np.ndarray, seed_words: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's starting word position and hash. ``bounds`` delimits the texts in ``word_hashes``."""
    if len(word_hashes) < seed_words + window - 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    n_kmers = len(word_hashes) - seed_words + 1
    kmers = np.zeros(n_kmers, np.uint64)
    for offset, factor in enumerate(splitmix64_hash(np.arange(1, seed_words + 1)) | 1):
        kmers += word_hashes[offset : offset + n_kmers] * factor
    kmers = splitmix64_hash(kmers)

    # Pack the position into the low bits so the sliding minimum also yields the argmin.
    minima = kmers >> 32 << 32 | np.arange(n_kmers, dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    remaining_words = np.repeat(bounds[1:], np.diff(bounds))[: len(minima)] - np.arange(
        len(minima)
    )
    minima = minima[remaining_words >= seed_words + window - 1]
    positions = (minima[run_start_mask(minima)] & 0xFFFFFFFF).astype(np.int64)
    return positions, kmers[positions]


def number_repeated_seeds(
    positions: np.ndarray,
    seeds: np.ndarray,
    bounds: np.ndarray,
    window: int,
    gap_threshold: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Salt repeats of a seed less than ``gap_threshold`` words apart with their distance from the first in the run.

    Otherwise every period of a repetitive text would match the first period of its copy, and no two
    matches would be collinear. Repeats within the same window are deduplicated.
    """
    order = np.argsort(seeds, kind="stable")
    positions, seeds = positions[order], seeds[order]
    is_run_start = run_start_mask(
        seeds, np.searchsorted(bounds, positions, side="right")
    )
    is_run_start[1:] |= np.diff(positions) >= gap_threshold
    run_starts = np.flatnonzero(is_run_start)
    run_ids = expand_segment_indices(np.diff(run_starts, append=len(positions)))[0]
    window_indices = (positions - positions[run_starts][run_ids]) // window
    selected = np.flatnonzero(run_start_mask(run_ids, window_indices))
    selected = selected[np.argsort(positions[selected])]
    return positions[selected], seeds[selected] + splitmix64_hash(
        window_indices[selected]
    )


def find_first_occurrences(
    positions: np.ndarray, seeds: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the index of each seed's first occurrence in the same text. Seeds must be sorted by position."""
    text_seed_keys = seeds ^ splitmix64_hash(
        np.searchsorted(bounds, positions, side="right")
    )
    _, first_indices, inverse = np.unique(
        text_seed_keys, return_index=True, return_inverse=True
    )
    return first_indices[inverse]


def in_any_range(starts: np.ndarray, ends: np.ndarray, n_positions: int) -> np.ndarray:
    """Return a mask of the positions covered by at least one inclusive ``[start, end]`` range."""
    start_counts, end_counts = (
        np.bincount(edges, minlength=n_positions + 1)
        for edges in (np.maximum(starts, 0), ends + 1)
    )
    return np.cumsum(start_counts - end_counts)[:n_positions] > 0
