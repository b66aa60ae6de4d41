"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated first. Each label's distinct vectors are partitioned into bounded-size
shards, whose graphs are built once and materialized. Each shard is then queried with its own vectors and
those of every earlier shard, so each pair within a label is considered once. A task checks its recall against
brute force, increases the beam width until it meets the target, verifies candidates in double precision, and
emits only counts and a spanning forest. The cost per label scales with its vector count times its shard count.
"""

import functools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    expr,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from reelmark.functions.arrow import list_array_to_matrix
from reelmark.llm.arrays import lengths_to_offsets, flatten, unflatten
from reelmark.llm.components import UnionFind, find_connected_components
from reelmark.llm.hnsw import (
    MAX_DEGREE,
    VECTOR_BATCH_SIZE,
    MAX_EF_SEARCH,
    Graph,
    compute_layer_sizes,
)
from reelmark.llm.tiles import assign_shards, replicate_to_tiles
from reelmark.session import shuffle_partitions
from reelmark.storage.scratch import materialize, materialize_result

MIN_COSINE = 0.98
MIN_RECALL = 0.995
FIRST_BEAM = 16

# Approximate maximum vectors per shard. High-dimensional vectors get smaller shards to fit the total value limit.
SHARD_VECTORS = 16_384
_SHARD_VALUES = 1 << 22

# Tolerance for rounding error, since graphs are searched in single precision.
_SLACK = 1e-4

_SHARD = ["label", "n_components", "shard"]
_TILE = ["label", "n_components", "host", "guest"]


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    min_recall: float = MIN_RECALL,
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """Link vectors with the same ``label`` and cosine similarity of at least ``min_cosine`` into components.

    Returns every row with ``vec_id``, ``n_links``, the smallest id in its connected component as
    ``component_id``, and ``kept``. There are no false positives; recall checks limit the fraction of missed
    links to about ``1 - min_recall``. Other columns are ignored.

    A row is never linked if its label is null, or its vector is null, empty or zero or contains a null or
    non-finite value. Vectors of different dimensions are not compared. Duplicate rows link to each other,
    and a null id is kept only if its group has no non-null id. Empty input gives empty output.
    """
    if not 0 < min_cosine < 1 or not 0 <= min_recall <= 1:
        raise ValueError("the cosine and the recall must lie between 0 and 1")
    df = embeddings.select(
        col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding"
    )
    groups = materialize_result(
        df.sparkSession,
        lambda: _find_duplicate_groups(df, min_cosine, min_recall, shard_vectors),
    )
    return groups.withColumn("kept", expr("vec_id <=> component_id"))


def _is_comparable() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    ).eqNullSafe(True)


def _find_duplicate_groups(
    df: DataFrame, min_cosine: float, min_recall: float, shard_vectors: int
) -> DataFrame:
    valid_df = df.filter(_is_comparable())
    nodes = materialize(
        valid_df.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumns(
            {"node": monotonically_increasing_id(), "n_components": F.size("embedding")}
        )
    )
    graphs = materialize(_build_graphs(nodes, min_cosine, shard_vectors))
    search = functools.partial(_search_tile, min_cosine, min_recall)
    links = materialize(
        _apply_per_group(
            replicate_to_tiles(graphs),
            _TILE,
            search,
            "node BIGINT, neighbor BIGINT, n_found BIGINT",
        )
    )
    link_counts = links.groupBy("node").agg(F.sum("n_found").alias("n_found"))
    dedup_results = materialize(
        nodes.join(
            link_counts.join(find_connected_components(nodes, links), "node"),
            "node",
            "left",
        ).selectExpr(
            "label",
            "embedding",
            "copies - 1 + coalesce(n_found, 0) AS n_links",
            "coalesce(component_id, first_id) AS component_id",
        )
    )
    invalid_df = df.filter(~_is_comparable()).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        valid_df.join(dedup_results, ["label", "embedding"])
        .select(*invalid_df.columns)
        .unionByName(invalid_df)
    )


def _apply_per_group(
    df: DataFrame, key: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group, sorted by ``lot`` and ``node``.

    The work is compute-heavy for its input size, so an explicit repartition prevents partition coalescing.
    """
    repartitioned_df = df.repartition(shuffle_partitions(df.sparkSession), *key)
    sort_keys = [("lot", "ascending"), ("node", "ascending")]
    return repartitioned_df.groupBy(*key).applyInArrow(
        lambda group: func(group.sort_by(sort_keys)), schema
    )


def _directions(table: pa.Table) -> np.ndarray:
    vectors = list_array_to_matrix(table["embedding"]).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_graphs(nodes: DataFrame, min_cosine: float, shard_vectors: int) -> DataFrame:
    """Build a graph per shard, adding each vector's ``shard``, ``hub`` and packed ``links`` for all its layers."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        graph = Graph.build(_directions(shard).astype(np.float32), min_cosine)
        node_indices = np.concatenate([np.arange(len(layer)) for layer in graph.layers])
        links = np.vstack(graph.layers)[np.argsort(node_indices, kind="stable")].astype(
            "<i4"
        )
        packed_links = unflatten(
            links.ravel(), lengths_to_offsets(np.bincount(node_indices) * MAX_DEGREE)
        )
        return shard.append_column("hub", pa.array(graph.hubs)).append_column(
            "links", packed_links
        )

    hashed_df = nodes.drop("first_id").withColumn("lot", xxhash64("embedding"))
    shard_capacity = least(lit(shard_vectors), _SHARD_VALUES / col("n_components"))
    sharded_df = assign_shards(hashed_df, _SHARD[:-1], "lot", shard_capacity)
    return _apply_per_group(
        sharded_df,
        _SHARD,
        build_shard_graph,
        f"{sharded_df.schema.toNullable().toDDL()}, hub BIGINT, links BINARY",
    )


def _deserialize_graph(shard: pa.Table, unit_vectors: np.ndarray) -> Graph:
    links, offsets = flatten(shard["links"].combine_chunks(), "<i4")
    adjacency = links.reshape(-1, MAX_DEGREE).astype(np.int64)
    row_offsets = offsets // MAX_DEGREE
    layers = [
        adjacency[row_offsets[:size] + layer]
        for layer, size in enumerate(compute_layer_sizes(len(shard)))
    ]
    return Graph(unit_vectors.astype(np.float32), layers, shard["hub"].to_numpy())


class RangeSearch:
    """Finds the vectors in a graph whose cosine similarity to a query is at least ``min_cosine``.

    ``unit_vectors`` are the graph's vectors in double precision. The angle between a query and a matching
    vector's hub is at most the threshold angle plus the maximum angle between any vector and its hub.
    """

    def __init__(
        self, graph: Graph, unit_vectors: np.ndarray, min_cosine: float
    ) -> None:
        self._graph = graph
        self._directions = unit_vectors
        self._min_cosine = min_cosine
        max_hub_angle = math.acos(
            min(
                1.0, np.einsum("ij,ij->i", unit_vectors, unit_vectors[graph.hubs]).min()
            )
        )
        self._floor = math.cos(math.acos(min_cosine) + max_hub_angle) - _SLACK

    def links(
        self, queries: np.ndarray, beam_width: int, query_hubs: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return verified links as query indices and vector indices.

        ``query_hubs`` gives the known hubs of queries that are themselves in the graph.
        """
        is_near = self._graph.nodes_near(
            queries.astype(np.float32), self._floor, beam_width
        )
        if query_hubs is not None:
            is_near[np.arange(len(queries)), query_hubs] = True
        candidates = np.flatnonzero(is_near.any(axis=0)[self._graph.hubs])
        is_verified = queries @ self._directions[candidates].T >= self._min_cosine
        query_idx, candidate_idx = np.nonzero(
            is_near[:, self._graph.hubs[candidates]] & is_verified
        )
        return query_idx, candidates[candidate_idx]

    def audited_beam(self, queries: np.ndarray, min_recall: float) -> int:
        """Double the beam width until it passes two recall checks against brute force or exceeds ``MAX_EF_SEARCH``.

        One check samples the real queries. True links can be too rare to estimate recall from those, so the other
        uses synthetic probes: graph vectors perturbed by almost the threshold angle.
        """
        rng = np.random.default_rng(0)
        beam_width = FIRST_BEAM
        targets = rng.choice(
            self._directions,
            min(VECTOR_BATCH_SIZE, len(self._directions)),
            replace=False,
        )
        noise = rng.standard_normal(targets.shape)
        probes = (
            targets
            + noise
            * 0.99
            * math.sqrt(1 - self._min_cosine**2)
            / np.linalg.norm(noise, axis=1)[:, None]
        )
        probes /= np.linalg.norm(probes, axis=1)[:, None]
        for sample in (
            probes,
            rng.choice(queries, min(VECTOR_BATCH_SIZE, len(queries)), replace=False),
        ):
            n_true = np.count_nonzero(
                sample @ self._directions.T >= self._min_cosine, axis=1
            )
            sample = sample[n_true > 0]
            n_true = n_true[n_true > 0]
            while (
                len(sample)
                and beam_width <= MAX_EF_SEARCH
                and self._recall(sample, n_true, beam_width) < min_recall
            ):
                beam_width *= 2
        return beam_width

    def _recall(
        self, queries: np.ndarray, n_true: np.ndarray, beam_width: int
    ) -> float:
        return (
            np.bincount(self.links(queries, beam_width)[0], minlength=len(queries))
            / n_true
        ).mean()


def _search_tile(min_cosine: float, min_recall: float, tile: pa.Table) -> pa.Table:
    """Return each linked ``node`` in the tile, its spanning-forest ``neighbor`` and its count of linked rows."""
    index_rows, query_rows = (
        tile.filter(pc.field("shard") == pc.field(role)) for role in ("host", "guest")
    )
    is_self_join = len(index_rows) == len(query_rows) == len(tile)
    rows, query_offset = (
        (index_rows, 0)
        if is_self_join
        else (pa.concat_tables([index_rows, query_rows]), len(index_rows))
    )
    union_find = UnionFind(len(rows))
    n_found = np.zeros(len(rows), np.int64)
    copies = rows["copies"].to_numpy()
    if len(index_rows) and len(query_rows):
        unit_vectors = _directions(index_rows)
        queries = _directions(query_rows)
        graph = _deserialize_graph(index_rows, unit_vectors)
        search = RangeSearch(graph, unit_vectors, min_cosine)
        beam_width = search.audited_beam(queries, min_recall)
        for start in range(0, len(queries), VECTOR_BATCH_SIZE):
            batch = slice(start, start + VECTOR_BATCH_SIZE)
            local_idx, match_idx = search.links(
                queries[batch], beam_width, graph.hubs[batch] if is_self_join else None
            )
            query_idx = query_offset + start + local_idx
            query_idx, match_idx = (
                query_idx[match_idx < query_idx],
                match_idx[match_idx < query_idx],
            )
            np.add.at(n_found, query_idx, copies[match_idx])
            np.add.at(n_found, match_idx, copies[query_idx])
            union_find.unite(query_idx, match_idx)
    nodes = rows["node"].to_numpy()
    return pa.table(
        {"node": nodes, "neighbor": nodes[union_find.roots], "n_found": n_found}
    ).filter(n_found > 0)
