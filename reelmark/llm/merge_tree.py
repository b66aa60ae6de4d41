"""Byte-pair encoding (BPE) merges using a segment tree.

Leaf ``i`` stores the rank of the pair starting at symbol ``i``, with ``i`` packed into its low bits. Each
internal node stores the minimum of its children, so the root is the leftmost pair with the lowest rank.
A merge updates three leaves and their ancestors, so a piece of ``n`` bytes takes ``O(n log n)`` time.
"""

import numpy as np

from reelmark.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    expand_segment_indices,
)

# Minimum batch size for vectorized merging. Smaller batches are cheaper to merge one piece at a time.
FEWEST_IN_LOCKSTEP = 16

_LEAVES_AT_ONCE = 1 << 16

# Sentinel for symbols removed by a merge and for padding outside a piece.
NO_SYMBOL = -1


class MergeRules:
    """A vocabulary's BPE merge rules, where ``rules[rank]`` holds the left, right and merged token ids."""

    def __init__(self, rules: np.ndarray) -> None:
        self._results = rules[:, 2]
        self._no_rank = len(rules)
        self._rank_of = {
            _pack_pair(left, right): rank
            for rank, (left, right, _) in enumerate(rules.tolist())
        }
        self._pairs, self._ranks = np.array(
            [*sorted(self._rank_of.items()), (2**63 - 1, self._no_rank)]
        ).T.copy()

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each piece until no rule applies, and return the token ids and new piece offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for depth in np.unique(depths[depths > 0]).tolist():
            pieces_at_depth = np.flatnonzero(depths == depth)
            for batch in (
                pieces_at_depth[batch_slice]
                for batch_slice in iter_bounded_slices(
                    lengths[pieces_at_depth], _LEAVES_AT_ONCE
                )
            ):
                row, column = expand_segment_indices(lengths[batch])
                positions = offsets[batch][row] + column
                padded = np.full((len(batch), 2 << depth), NO_SYMBOL)
                padded[row, column] = symbols[positions]
                if len(batch) < FEWEST_IN_LOCKSTEP:
                    padded = np.array(
                        [self._merge_one(piece, depth) for piece in padded.tolist()]
                    )
                else:
                    self._merge_in_lockstep(padded, depth)
                symbols[positions] = padded[row, column]
        keep_mask = symbols != NO_SYMBOL
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _pack_pair(left, right)
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_rank
        )

    def _trees(self, padded: np.ndarray, depth: int) -> np.ndarray:
        """Build one segment tree per row. Node 1 is the root, and node ``i`` has children ``2i`` and ``2i + 1``."""
        n_leaves = 1 << depth
        trees = np.empty_like(padded)
        trees[:, n_leaves:] = self._rank(
            padded[:, :n_leaves], padded[:, 1 : n_leaves + 1]
        ) << depth | np.arange(n_leaves)
        for width in (n_leaves >> level for level in range(1, depth + 1)):
            children = trees[:, 2 * width : 4 * width]
            trees[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return trees

    def _merge_one(self, symbols: list[int], depth: int) -> list[int]:
        """Apply merges to a single piece, which must be padded to twice the number of leaves."""
        n_leaves = 1 << depth
        tree = self._trees(np.array([symbols]), depth)[0].tolist()
        next_index = list(range(1, n_leaves + 2))
        prev_index = list(range(-1, n_leaves))

        def update_leaf(leaf: int) -> None:
            rank = self._rank_of.get(
                _pack_pair(symbols[leaf], symbols[next_index[leaf]]), self._no_rank
            )
            node = n_leaves + leaf
            min_key = rank << depth | leaf
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        while (rank := tree[1] >> depth) != self._no_rank:
            left = tree[1] & (n_leaves - 1)
            right = next_index[left]
            symbols[left], symbols[right] = int(self._results[rank]), NO_SYMBOL
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for changed in (max(prev_index[left], 0), left, right):
                update_leaf(changed)
        return symbols

    def _merge_in_lockstep(self, padded: np.ndarray, depth: int) -> None:
        """Vectorized, in-place version of :meth:`_merge_one`. Each step applies one merge per unfinished row."""
        n_leaves = 1 << depth
        symbols = padded.ravel()
        trees = self._trees(padded, depth).ravel()
        next_index = np.arange(1, padded.size + 1)
        prev_index = np.arange(-1, padded.size - 1)
        row_offsets = np.arange(0, padded.size, 2 * n_leaves)
        while len(
            row_offsets := row_offsets[trees[row_offsets + 1] >> depth != self._no_rank]
        ):
            roots = trees[row_offsets + 1]
            left = row_offsets + (roots & (n_leaves - 1))
            right = next_index[left]
            symbols[left], symbols[right] = self._results[roots >> depth], NO_SYMBOL
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            changed = np.stack([np.maximum(prev_index[left], row_offsets), left, right])
            leaves = changed - row_offsets
            trees[changed + n_leaves] = (
                self._rank(symbols[changed], symbols[next_index[changed]]) << depth
                | leaves
            )
            for nodes in (
                (leaves + n_leaves) >> level for level in range(1, depth + 1)
            ):
                left_child = row_offsets + 2 * nodes
                trees[row_offsets + nodes] = np.minimum(
                    trees[left_child], trees[left_child + 1]
                )


def _pack_pair(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    """Pack two token ids into one integer key, which is negative if either is ``NO_SYMBOL``."""
    return left << 32 | right
