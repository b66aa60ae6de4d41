"""Bit-sliced Hamming distances between 64-bit fingerprints, with 64 comparisons per machine word.

Fingerprints are stored transposed: a block of 64 becomes 64 words (bit planes), where plane ``p`` holds
bit ``p`` of each fingerprint. A query's distances to a whole block accumulate in counters with the same layout.
"""

from collections.abc import Iterator

import numpy as np

from reelmark.llm.arrays import iter_bounded_slices, expand_segment_indices

BITS = 64

# Query-block comparisons per batch, sized so that their counters fit in the CPU cache.
_COMPARISON_BATCH_SIZE = 1 << 14

_PLANES_BETWEEN_CHECKS = 16

_LOWER_LANE_MASKS = np.array([(1 << lane) - 1 for lane in range(BITS + 1)], np.uint64)


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all pairs ``(i, j)`` with ``starts[i] <= j < stops[i]`` within Hamming distance ``radius``."""
    planes = _to_bit_planes(fingerprints)
    n_blocks = np.where(starts < stops, (stops - 1) // BITS - starts // BITS + 1, 0)
    for row_slice in iter_bounded_slices(n_blocks, _COMPARISON_BATCH_SIZE):
        query_idx, block_idx = expand_segment_indices(n_blocks[row_slice])
        query_idx += row_slice.start
        block_idx += starts[query_idx] // BITS
        low, high = (
            np.clip(bound[query_idx] - block_idx * BITS, 0, BITS)
            for bound in (starts, stops)
        )
        range_masks = _LOWER_LANE_MASKS[high] ^ _LOWER_LANE_MASKS[low]
        comparison_idx, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[query_idx], block_idx, range_masks, radius
        )
        match_idx, lane_idx = np.nonzero(_unpack_bits(lane_masks))
        yield query_idx[comparison_idx][match_idx], block_idx[comparison_idx][
            match_idx
        ] * BITS + lane_idx


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, with one row per bit and one word per block."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and matching lanes of the query-block comparisons with a selected lane within ``radius``.

    The counters are initialized to overflow exactly when a distance exceeds the radius, which clears that
    lane's bit in ``lane_masks``. A comparison is pruned once all its lanes are cleared.
    """
    n_counter_bits = max(1, radius.bit_length())
    initial_count = (1 << n_counter_bits) - 1 - radius
    counters = np.stack(
        [lane_masks * (initial_count >> bit & 1) for bit in range(n_counter_bits)]
    )
    comparison_idx, signed_queries = np.arange(len(queries)), queries.view(np.int64)

    def get_mismatches(plane: int) -> np.ndarray:
        broadcast_query_bit = signed_queries << (BITS - 1 - plane) >> (BITS - 1)
        return planes[plane].take(block_idx) ^ broadcast_query_bit.view(np.uint64)

    for first_plane in range(0, BITS, _PLANES_BETWEEN_CHECKS):
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            counters[0], carry = _carry_save_add(
                counters[0], get_mismatches(plane), get_mismatches(plane + 1)
            )
            for bit in range(1, n_counter_bits):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        comparison_idx, signed_queries, block_idx, lane_masks = (
            comparison_idx[active],
            signed_queries[active],
            block_idx[active],
            lane_masks[active],
        )
        counters = counters.take(active, axis=1)
    return comparison_idx, lane_masks


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)
