"""Hierarchical Navigable Small World (HNSW) index (Malkov and Yashunin, 2018) over one shard's unit vectors.

The vectors must be shuffled, because each layer is a prefix of the layer below.
Search and insertion are vectorized over batches.

A cluster of near-duplicates would saturate any search beam that reaches it. A near-duplicate of an existing
node is therefore assigned to that node (its hub) instead of being inserted, and matches whenever the hub does.
"""

import math
from typing import NamedTuple

import numpy as np

from reelmark.llm.arrays import run_start_mask, expand_segment_indices

# Neighbours selected for a new node (M in the paper). Reverse edges can raise its degree to twice this.
NEIGHBORS = 16
MAX_DEGREE = 2 * NEIGHBORS

EF_CONSTRUCTION = 32

# Above this beam width, graph traversal costs more than a brute-force scan.
MAX_EF_SEARCH = 512

VECTOR_BATCH_SIZE = 256

NO_NODE = -1
_NO_SIMILARITY = -2.0


def compute_layer_sizes(n_vectors: int) -> list[int]:
    """Return the number of vectors in each layer, bottom layer first."""
    sizes = [n_vectors]
    while sizes[-1] > NEIGHBORS:
        sizes.append(sizes[-1] // NEIGHBORS)
    return sizes


class Graph(NamedTuple):
    """An HNSW graph: the ``vectors``, padded adjacency lists for each layer, and each vector's hub node."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    hubs: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, duplicate_threshold: float) -> "Graph":
        """Build the graph in growing batches, collapsing vectors with cosine similarity >= ``duplicate_threshold``."""
        sizes = compute_layer_sizes(len(vectors))
        graph = cls(
            vectors,
            [np.full((size, MAX_DEGREE), NO_NODE) for size in sizes],
            np.arange(len(vectors)),
        )
        start = 1
        while start < len(vectors):
            top_layer = sum(start < size for size in sizes) - 1
            stop = min(sizes[top_layer], 2 * start, start + VECTOR_BATCH_SIZE)
            graph._insert(np.arange(start, stop), top_layer, duplicate_threshold)
            start = stop
        return graph

    def nodes_near(
        self, queries: np.ndarray, min_similarity: float, ef: int
    ) -> np.ndarray:
        """Return a query-by-vector mask of the nodes found with cosine similarity >= ``min_similarity``.

        If all ``ef`` results of a query meet the threshold there may be more, so it is retried with a wider beam.
        """
        is_node = self.hubs == np.arange(len(self.hubs))
        if ef > MAX_EF_SEARCH:
            return (queries @ self.vectors.T >= min_similarity) & is_node
        nodes, similarities = self._walk(0, queries, self._descend(queries, 0), ef)
        matches = np.zeros((len(queries), len(self.vectors)), bool)
        query, rank = np.nonzero(similarities >= min_similarity)
        matches[query, nodes[query, rank]] = True
        if len(saturated := np.flatnonzero(similarities.min(axis=1) >= min_similarity)):
            matches[saturated] = self.nodes_near(
                queries[saturated], min_similarity, 4 * ef
            )
        return matches

    def _descend(self, queries: np.ndarray, layer: int) -> np.ndarray:
        """Find each query's entry point into ``layer`` by greedily searching the layers above it."""
        entry_points = np.zeros((len(queries), 1), np.int64)
        for upper_layer in range(len(self.layers) - 1, layer, -1):
            entry_points, _ = self._walk(upper_layer, queries, entry_points, 1)
        return entry_points

    def _walk(
        self, layer: int, queries: np.ndarray, entry_points: np.ndarray, ef: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search and return each query's top ``ef`` nodes and cosine similarities, best first."""
        adjacency = self.layers[layer]
        query_ids = np.arange(len(queries))
        # The extra column is for the NO_NODE sentinel, which is always marked as visited.
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, NO_NODE] = visited[query_ids, entry_points[:, 0]] = True
        nodes = np.full((len(queries), ef), NO_NODE)
        similarities = np.full(nodes.shape, _NO_SIMILARITY, np.float32)
        nodes[:, 0], similarities[:, 0] = entry_points[:, 0], _rowwise_dot(
            queries, self.vectors[entry_points[:, 0]]
        )
        in_frontier = nodes != NO_NODE
        n_expand = math.ceil(ef / 8)
        while len(active := np.flatnonzero(in_frontier.any(axis=1))):
            rows = active[:, None]
            best = np.argsort(~in_frontier[active], axis=1, kind="stable")[:, :n_expand]
            neighbors = np.where(
                in_frontier[rows, best, None], adjacency[nodes[rows, best]], NO_NODE
            )
            in_frontier[rows, best] = False
            pairs = (
                neighbors.reshape(len(active), -1) + rows * visited.shape[1]
            ).ravel()
            pairs = np.sort(pairs[~visited.ravel().take(pairs)])
            query, node = np.divmod(pairs[run_start_mask(pairs)], visited.shape[1])
            visited[query, node] = True
            cosines = _rowwise_dot(
                queries.take(query, axis=0), self.vectors.take(node, axis=0)
            )
            if (better := cosines > similarities[query, -1]).any():
                updated, candidates, candidate_scores = _to_padded_rows(
                    query[better], node[better], cosines[better]
                )
                merged = np.hstack([similarities[updated], candidate_scores])
                top_k = (
                    np.arange(len(updated))[:, None],
                    np.argsort(-merged, axis=1)[:, :ef],
                )
                similarities[updated], nodes[updated] = (
                    merged[top_k],
                    np.hstack([nodes[updated], candidates])[top_k],
                )
                in_frontier[updated] = np.hstack(
                    [in_frontier[updated], candidates != NO_NODE]
                )[top_k]
        return nodes, similarities

    def _insert(
        self, new_ids: np.ndarray, top_layer: int, duplicate_threshold: float
    ) -> None:
        """Insert a batch into layers 0 to ``top_layer``. Vectors in the batch can also link to each other."""
        vectors, layer_results = self.vectors[new_ids], {}
        nodes = self._descend(vectors, top_layer)
        for layer in range(top_layer, -1, -1):
            nodes, similarities = layer_results[layer] = self._walk(
                layer, vectors, nodes, EF_CONSTRUCTION
            )
        pairwise = vectors @ vectors.T
        np.fill_diagonal(pairwise, _NO_SIMILARITY)

        self.hubs[new_ids] = np.where(
            similarities[:, 0] >= duplicate_threshold, nodes[:, 0], new_ids
        )
        self._gather_satellites(new_ids, pairwise >= duplicate_threshold)
        if not (is_node := self.hubs[new_ids] == new_ids).any():
            return
        new_ids = new_ids[is_node]
        pairwise = pairwise[is_node][:, is_node]
        peers = np.where(pairwise > _NO_SIMILARITY, new_ids, NO_NODE)
        for layer, (nodes, similarities) in layer_results.items():
            candidates = np.hstack([nodes[is_node], peers])
            scores = np.hstack([similarities[is_node], pairwise])
            self.layers[layer][new_ids, :NEIGHBORS] = self._diverse(
                candidates, scores, NEIGHBORS
            )
            self._link_back(self.layers[layer], new_ids)

    def _gather_satellites(self, new_ids: np.ndarray, is_duplicate: np.ndarray) -> None:
        """Group near-duplicates within a batch that match no existing node, using the first as their hub."""
        for row in np.flatnonzero(is_duplicate.any(axis=1)):
            is_node = self.hubs[new_ids] == new_ids
            if is_node[row]:
                self.hubs[
                    new_ids[is_duplicate[row] & is_node & (new_ids > new_ids[row])]
                ] = new_ids[row]

    def _link_back(self, adjacency: np.ndarray, new_ids: np.ndarray) -> None:
        """Add reverse edges to the new nodes, pruning any neighbour list that exceeds ``MAX_DEGREE``."""
        sources = np.repeat(new_ids, NEIGHBORS)
        targets = adjacency[new_ids, :NEIGHBORS].ravel()
        missing = np.flatnonzero(
            (targets != NO_NODE) & (adjacency[targets] != sources[:, None]).all(axis=1)
        )
        if not len(missing):
            return
        missing = missing[np.argsort(targets[missing], kind="stable")]
        targets, incoming = _to_padded_rows(targets[missing], sources[missing])
        candidates = -np.sort(
            -np.hstack([adjacency[targets], incoming[:, :MAX_DEGREE]]), axis=1
        )
        adjacency[targets] = candidates[:, :MAX_DEGREE]
        overflow_rows = np.flatnonzero(candidates[:, MAX_DEGREE] != NO_NODE)
        for start in range(0, len(overflow_rows), VECTOR_BATCH_SIZE):
            rows = overflow_rows[start : start + VECTOR_BATCH_SIZE]
            cosines = (
                self.vectors[candidates[rows]] @ self.vectors[targets[rows], :, None]
            )[:, :, 0]
            scores = np.where(candidates[rows] == NO_NODE, _NO_SIMILARITY, cosines)
            # Prune below capacity so that most later insertions don't trigger another pruning pass.
            adjacency[targets[rows]] = NO_NODE
            adjacency[targets[rows], : MAX_DEGREE * 3 // 4] = self._diverse(
                candidates[rows], scores, MAX_DEGREE * 3 // 4
            )

    def _diverse(
        self, candidates: np.ndarray, similarities: np.ndarray, n: int
    ) -> np.ndarray:
        """Select ``n`` neighbours per row, preferring those closer to the node than to any already selected."""
        rows = np.arange(len(candidates))[:, None]
        best = np.argsort(-similarities, axis=1)[:, : n + NEIGHBORS]
        candidates = candidates[rows, best]
        similarities = similarities[rows, best]
        vectors = self.vectors[candidates]
        occludes = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
        is_occluded = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_occluded[:, rank + 1 :] |= (
                occludes[:, rank, rank + 1 :] & ~is_occluded[:, [rank]]
            )
        return candidates[rows, np.argsort(is_occluded, axis=1, kind="stable")[:, :n]]


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _to_padded_rows(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys and their nodes and similarities as padded rows. ``keys`` must be sorted."""
    group_starts = np.flatnonzero(run_start_mask(keys))
    row_idx, col_idx = expand_segment_indices(np.diff(group_starts, append=len(keys)))
    shape = len(group_starts), col_idx.max() + 1
    matrices = [
        np.full(shape, padding, column.dtype)
        for column, padding in zip(columns, (NO_NODE, _NO_SIMILARITY))
    ]
    for matrix, column in zip(matrices, columns):
        matrix[row_idx, col_idx] = column
    return [keys[group_starts], *matrices]
