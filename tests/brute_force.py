"""Brute-force Python reference implementations of the library's Spark operations."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence

import numpy as np
import pytest
from pyspark.sql import DataFrame

Vectors = dict[int, np.ndarray]


def valid_rows(ratings: DataFrame) -> list[tuple]:
    """Collect ``(user_id, movie_id, rating, rated_at)`` for rows with a rating from 1 to 5."""
    rows = ratings.select("user_id", "movie_id", "rating", "rated_at").collect()
    return [tuple(row) for row in rows if row.rating in (1, 2, 3, 4, 5)]


def latest_rows(ratings: DataFrame) -> list[tuple]:
    """Return the latest valid row for each user-movie pair."""
    sorted_rows = sorted(
        valid_rows(ratings), key=lambda row: (_recency_key(row), row[2])
    )
    return list({row[:2]: row for row in sorted_rows}.values())


def held_out_rows(ratings: DataFrame) -> list[tuple]:
    """Return the 10 most recent deduplicated ratings for each user who has at least 20."""
    histories = (
        rows for rows in group_rows(latest_rows(ratings)).values() if len(rows) >= 20
    )
    return [
        row
        for rows in histories
        for row in sorted(rows, key=lambda row: (_recency_key(row), row[1]))[-10:]
    ]


def _recency_key(row: tuple) -> tuple:
    return row[3] is not None, row[3]


def group_rows(rows: Iterable[Sequence], position: int = 0) -> dict[int, list]:
    """Group rows by the value at index ``position``."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[position]].append(row)
    return dict(groups)


def collect_vectors(factors_df: DataFrame, rated_above: int = 0) -> Vectors:
    """Collect ``factors`` by ID for users or movies with more than ``rated_above`` ratings."""
    return {
        row[0]: np.array(row.factors)
        for row in factors_df.collect()
        if row.n_ratings > rated_above
    }


def solve_user_vector(
    rows: Sequence[tuple], movie_factors: Vectors, implicit: bool = False
) -> np.ndarray:
    """Solve for one user's factor vector using regularised least squares."""
    rated_factors = np.array([movie_factors[row[1]] for row in rows])
    ratings = np.array([row[2] for row in rows], dtype=float)
    penalty = 0.01 * len(rows) * np.eye(rated_factors.shape[1])
    if not implicit:
        return np.linalg.solve(
            rated_factors.T @ rated_factors + penalty, rated_factors.T @ ratings
        )
    all_factors = np.array(list(movie_factors.values()))
    return np.linalg.solve(
        all_factors.T @ all_factors
        + rated_factors.T * ratings @ rated_factors
        + penalty,
        rated_factors.T @ (1 + ratings),
    )


def assert_close_vectors(actual: Sequence[float], expected: np.ndarray) -> None:
    """Assert that the relative L2 error is at most 1e-3."""
    assert np.linalg.norm(np.array(actual) - expected) <= 1e-3 * np.linalg.norm(
        expected
    )


def assert_top_n_by_dot_product(
    rows: Iterable[Sequence],
    queries: Vectors,
    items: Vectors,
    n: int,
    excluded: Collection[tuple] = (),
) -> None:
    """Assert that ``(query, rank, item, score)`` rows rank each query's top ``n`` items by descending dot product."""
    rows_by_query = group_rows(rows)
    assert queries and set(rows_by_query) <= set(queries)
    for query, query_vector in queries.items():
        scores = {
            item: query_vector @ item_vector
            for item, item_vector in items.items()
            if (query, item) not in excluded
        }
        expected_scores = sorted(scores.values(), reverse=True)[:n]
        ranked_rows = sorted(
            rows_by_query.get(query, []), key=lambda row: (-row[3], row[2])
        )
        assert [row[1] for row in ranked_rows] == list(
            range(1, len(expected_scores) + 1)
        )
        assert len({row[2] for row in ranked_rows}) == len(ranked_rows)
        assert [row[3] for row in ranked_rows] == pytest.approx(
            expected_scores, abs=1e-4
        )
        assert [scores[row[2]] for row in ranked_rows] == pytest.approx(
            expected_scores, abs=1e-4
        )


def rmse(predicted: Iterable[float], actual: Iterable[float]) -> float:
    """Compute the root mean squared error."""
    return float(
        np.sqrt(
            np.mean(
                [
                    (prediction - label) ** 2
                    for prediction, label in zip(predicted, actual)
                ]
            )
        )
    )
