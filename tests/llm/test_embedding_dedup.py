"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelmark.llm import embedding_dedup, queries
from reelmark.llm.embedding_dedup import RangeSearch, find_embedding_duplicates
from reelmark.llm.hnsw import NO_NODE, MAX_EF_SEARCH, Graph
from tests.comparing import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, reachable, min_non_null_id
from tests.tables import create_dataframe

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def expected_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = zip(*rows)
    normalized = normalize_vectors(np.array(vectors, np.float32).astype(np.float64))
    is_edge = (
        (normalized @ normalized.T >= 0.98)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    groups = reachable(range(len(rows)), np.argwhere(is_edge).tolist())
    min_ids = [
        min_non_null_id(ids[member] for member in groups[i]) for i in range(len(rows))
    ]
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, degree, min_id in zip(ids, is_edge.sum(1).tolist(), min_ids)
    ]


@pytest.mark.parametrize(
    "shard_vectors", [10_000, 150], ids=["one shard per label", "several shards"]
)
def test_groups_match_brute_force_for_clusters_chains_and_duplicates(
    spark, shard_vectors
):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(600, 24))
    cluster = base_vectors[0] + rng.normal(0, 0.11, (300, 24))
    angles = np.arange(14)[:, None] * 0.19
    chain = np.hstack([np.cos(angles), np.sin(angles), np.zeros((14, 22))])
    vectors = np.vstack(
        [base_vectors, cluster, chain, 3 * base_vectors[:20], [base_vectors[1]] * 50]
    ).tolist()
    rows = [
        (vec_id, vector, int(vec_id % 5 == 0 and vec_id < 900))
        for vec_id, vector in enumerate(vectors)
    ]
    rows += [rows[3], (None, vectors[4], 0)]
    result_df = find_embedding_duplicates(
        create_dataframe(spark, EMBEDDINGS_SCHEMA, rows), shard_vectors=shard_vectors
    )
    assert_same_rows(result_df.collect(), expected_groups(rows))


def test_invalid_vectors_and_null_labels_have_no_matches(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    isolated = [
        *((vector, 1) for vector in invalid * 2),
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0, 0.0], 1),
    ]
    rows = [
        (vec_id, *row)
        for vec_id, row in enumerate(
            [*isolated, ([1e38, 2e38], 1), ([1e-38, 2e-38], 1)]
        )
    ]
    df = create_dataframe(spark, EMBEDDINGS_SCHEMA, [*rows, (None, [5.0], 2)])
    actual = find_embedding_duplicates(
        df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    ).collect()
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(len(isolated)), None]]
    assert_same_rows(actual, [*singletons, (15, 1, 15, True), (16, 1, 15, False)])


def test_increases_ef_search_until_target_recall_is_met(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "FIRST_BEAM", 1)
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.normal(size=(3_000, 48)))
    query_vectors = normalize_vectors(
        vectors[-1_000:] + rng.normal(0, 0.02, (1_000, 48))
    )
    graph = Graph.build(vectors.astype(np.float32), 0.98)
    search = RangeSearch(graph, vectors, 0.98)
    ef_search = search.audited_beam(query_vectors, 0.995)
    assert [len(layer) for layer in graph.layers] == [3_000, 187, 11]
    assert all(
        (layer != NO_NODE).any(axis=1).all() and layer.max() < len(layer)
        for layer in graph.layers
    )
    assert 1 < ef_search < MAX_EF_SEARCH
    assert (
        len(search.links(query_vectors, 1)[0])
        < 985
        <= len(search.links(query_vectors, ef_search)[0])
    )


def test_query_matches_brute_force_on_sample_corpus(spark, corpus):
    result_df = queries.embedding_duplicate_groups(spark, corpus.folder)
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert_same_rows(result_df.collect(), expected_groups(corpus.embeddings.collect()))
