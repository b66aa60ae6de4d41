"""Check recommender evaluation metrics by recomputing them in Python from the same model."""

import json
import math
import random
from statistics import mean

import pytest

from reelmark.jobs.models import evaluate_rankings
from reelmark.recommender.model import Model
from tests.brute_force import (
    group_rows,
    held_out_rows,
    latest_rows,
    rmse,
    collect_vectors,
)


@pytest.fixture(scope="module")
def test_rows(awkward) -> set[tuple]:
    return {row[:3] for row in held_out_rows(awkward.ratings)}


@pytest.fixture(scope="module")
def training_rows(awkward, test_rows) -> set[tuple]:
    return {row[:3] for row in latest_rows(awkward.ratings)} - test_rows


@pytest.mark.parametrize("candidate_above", [10, 1_000])
def test_ranking_metrics_and_summary_match_reference(
    spark, awkward, training_rows, test_rows, tmp_path, candidate_above
):
    rows = evaluate_rankings(
        awkward.ratings, str(tmp_path / "out"), candidate_above=candidate_above
    ).collect()
    model = Model.load(spark, str(tmp_path / "out" / "model"))
    user_vectors = collect_vectors(model.users)
    candidate_vectors = collect_vectors(model.movies, candidate_above)
    relevant_by_user = group_rows(row for row in test_rows if row[2] >= 4)
    seen_pairs = {row[:2] for row in training_rows}

    def compute_dcg(ranks) -> float:
        return sum(1 / math.log2(rank + 1) for rank in ranks)

    assert sorted(row.user_id for row in rows) == sorted(relevant_by_user)
    assert any(row.n_hits for row in rows) == bool(candidate_vectors)
    for row in rows:
        scores = {
            movie: user_vectors[row.user_id] @ vector
            for movie, vector in candidate_vectors.items()
        }
        unseen = [
            movie
            for movie in sorted(scores, key=scores.get, reverse=True)
            if (row.user_id, movie) not in seen_pairs
        ]
        relevant = {rating_row[1] for rating_row in relevant_by_user[row.user_id]}
        hit_ranks = [
            rank for rank, movie in enumerate(unseen[:20], start=1) if movie in relevant
        ]
        assert row[1:4] == (len(relevant), unseen[:20], len(hit_ranks))
        ideal_dcg = compute_dcg(range(1, len(relevant) + 1))
        assert row[4:] == pytest.approx(
            (
                len(hit_ranks) / 20,
                len(hit_ranks) / len(relevant),
                compute_dcg(hit_ranks) / ideal_dcg,
            )
        )
    summary = json.loads((tmp_path / "out" / "summary.json").read_text())
    assert (summary["n_users"], summary["mean_ndcg"]) == (
        len(rows),
        pytest.approx(mean(row[6] for row in rows)),
    )
