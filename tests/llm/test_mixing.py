"""Tests for source mixing: per-source target sizes and the invariants preserved by rounding."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from reelmark.llm import mixing, queries
from tests.brute_force import group_rows
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.corpora import documents, make_edge_case_rows, split

CYCLIC_WEIGHTS = mixing.weight_cyclically([1, 2, 3])


def make_skewed_rows() -> list[tuple]:
    """Build skewed sources where two hit the upsampling cap, one only after the other's excess is redistributed."""
    rng = random.Random(1)
    counts = {"Z": 900, "a": 5, "b": 110, "é": 150, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * rng.randint(1, 40), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (-1, None, None, "empty")]


def test_redistributes_excess_and_meets_targets_within_one_document(spark):
    plan = mixing.plan_mix(documents(spark, make_skewed_rows()), CYCLIC_WEIGHTS)
    rows_by_source = group_rows(plan.collect(), position=-1)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights, targets = {"Z": 1, "a": 2, "b": 3, "empty": 1, "é": 2, None: 3}, {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if scale * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: scale * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    assert not re.search("Python|Arrow|Pandas", get_physical_plan(plan))
    for source, rows in rows_by_source.items():
        rate = targets[source] / max(sizes[source], 1)
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in rows
        )
        assert all(
            abs(row.copies - rate) < 1 and row.taken == row.copies * row.size
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - targets[source]) <= 40


def test_sampling_probability_is_independent_of_document_length(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 16)
    docs = documents(
        spark,
        [
            (doc_id, "w " * [1, 10, 100][doc_id % 3], None, "only")
            for doc_id in range(9_000)
        ],
    )
    plan = mixing.plan_mix(
        docs, mixing.weight_by_source_name({"only": 1}), share=0.3
    ).toPandas()
    assert np.allclose(plan.groupby("size").copies.mean(), 0.3, atol=0.03)
    assert abs(plan.taken.sum() - plan.target[0]) <= 100


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def collect_plan(rows: list[tuple], n_partitions: int, seed: int) -> list:
        return sorted(
            mixing.plan_mix(
                documents(spark, rows, n_partitions), CYCLIC_WEIGHTS, seed=seed
            ).collect()
        )

    baseline = collect_plan(make_skewed_rows(), 1, 0)
    assert (
        baseline
        == collect_plan(make_skewed_rows()[::-1], 4, 0)
        != collect_plan(make_skewed_rows(), 1, 1)
    )


def test_replicates_unmodified_rows_according_to_plan(spark):
    rows = [row for row in make_edge_case_rows() if row[0] != -5] + make_skewed_rows()[
        ::20
    ]
    docs = documents(spark, rows)
    weights = mixing.weight_by_source_name({"web": 5, "Z": 0}, otherwise=1)
    plan = mixing.plan_mix(docs, weights).collect()
    mixed = mixing.mix_sources(docs, weights).collect()
    assert_same_rows(
        [row[:2] for row in plan], [(row[0], len(split(row[1]))) for row in rows]
    )
    assert set(mixed) <= set(docs.where("NOT source <=> 'Z'").collect())
    planned_counts = Counter(row[:2] for row in plan for _ in range(row.copies))
    assert (
        Counter((row.doc_id, len(split(row.text))) for row in mixed) == planned_counts
    )


def test_long_document_is_never_partially_sampled(spark):
    (row,) = (
        mixing.plan_mix(documents(spark, make_edge_case_rows()), CYCLIC_WEIGHTS)
        .where("doc_id = -5")
        .collect()
    )
    assert row.size == 170_000 and row.taken in (0, 170_000)


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        mixing.weight_by_source_name({"web": -1})


def test_query_targets_match_reference_sql(spark, corpus):
    plan = queries.source_mix(spark, corpus.folder)
    assert_matches_sql(
        plan.drop("taken", "copies", "source"),
        corpus.folder,
        queries.SOURCE_TARGETS_SQL,
    )
