"""Check the schemas, keys, invariants and accuracy of named queries with no SQL equivalent on a realistic dataset.

Training is deterministic, so every query's rankings can be validated against the factor vectors of a single model.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from reelmark.plans.registry import get_equivalent_sql, get_named_queries
from tests.brute_force import assert_top_n_by_dot_product

PAIR_COLUMNS = ["user_id", "movie_id"]
QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if not get_equivalent_sql(query)
}

_PAIR_SCHEMA = "user_id BIGINT, movie_id BIGINT"
_RATING_SCHEMA = f"{_PAIR_SCHEMA}, rating INT, rated_at BIGINT"
_RANKING_SCHEMA = "user_id BIGINT, place INT, movie_id BIGINT"
_SCORE_SCHEMA = (
    "prediction FLOAT, user_factors ARRAY<FLOAT>, movie_factors ARRAY<FLOAT>"
)

# Each query's unique key columns (empty if it has none) and expected DDL schema.
RESULT_KEYS_AND_SCHEMAS = {
    "recommend_popular_movies_job": (
        "movie_id",
        "movie_id BIGINT, title STRING, n_ratings BIGINT, own_rating DOUBLE, prediction FLOAT, place INT, "
        "recommended BOOLEAN",
    ),
    "recommend_all_movies_job": (
        "place",
        f"place INT, movie_id BIGINT, title STRING, n_ratings BIGINT, {_SCORE_SCHEMA}",
    ),
    "five_fold_split_job": ("user_id movie_id", f"{_RATING_SCHEMA}, test_fold INT"),
    "holdout_split_job": ("user_id movie_id", f"{_RATING_SCHEMA}, test_set STRING"),
    "trimmed_dataset_sample": ("", _RATING_SCHEMA),
    "approx_genre_audiences": (
        "genre rated_month",
        "genre STRING, rated_month STRING, n_ratings BIGINT, approx_users BIGINT",
    ),
    "approx_activity_quantiles": (
        "measure pct",
        "measure STRING, pct INT, n_values BIGINT, estimate DOUBLE",
    ),
    "approx_most_rated_movies": (
        "movie_id",
        "movie_id BIGINT, approx_ratings BIGINT, total_ratings BIGINT",
    ),
    "approx_lookalike_accounts": (
        "user_id other_user_id",
        "user_id BIGINT, other_user_id BIGINT, n_common BIGINT, similarity DOUBLE",
    ),
    "user_taste_segments": (
        "user_id",
        "user_id BIGINT, genre_shares ARRAY<DOUBLE>, segment INT, distance DOUBLE",
    ),
    "account_suspicion_scores": (
        "user_id",
        "user_id BIGINT, n_movies BIGINT, repeats BIGINT, hasty BIGINT, pushes BIGINT, teamed BIGINT, copies BIGINT, "
        "anonymous INT, suspicion DOUBLE, is_suspect BOOLEAN",
    ),
    "vote_stuffing_rings": (
        "user_id",
        "user_id BIGINT, ring_id BIGINT, n_accounts BIGINT",
    ),
    "vote_stuffing_detection": (
        "movie_id",
        "movie_id BIGINT, n_ratings BIGINT, avg_rating DOUBLE, n_suspects BIGINT, n_honest_raters BIGINT, "
        "honest_avg DOUBLE, score DOUBLE, place BIGINT",
    ),
    "als_model_factors": (
        "side entity_id",
        "side STRING, entity_id BIGINT, n_ratings BIGINT, factors ARRAY<FLOAT>",
    ),
    "als_pair_scores": (
        "cold_start user_id movie_id",
        f"cold_start STRING, {_PAIR_SCHEMA}, status STRING, prediction FLOAT",
    ),
    "als_recommendation_lists": (
        "user_id",
        "user_id BIGINT, n_recommendations INT, recommendations ARRAY<STRUCT<movie_id: BIGINT, prediction: FLOAT>>",
    ),
    "als_recommendation_rows": (
        "user_id place",
        f"{_RANKING_SCHEMA}, title STRING, prediction FLOAT",
    ),
    "saved_model_requests_job": (
        "request user_id movie_id",
        f"request STRING, {_PAIR_SCHEMA}, place INT, title STRING, {_SCORE_SCHEMA}",
    ),
    "als_all_user_recommendations": (
        "user_id place",
        f"{_RANKING_SCHEMA}, title STRING, prediction FLOAT",
    ),
    "als_movie_audiences": (
        "movie_id place",
        "movie_id BIGINT, place INT, user_id BIGINT, prediction FLOAT",
    ),
    "als_similar_movies": (
        "movie_id place",
        "movie_id BIGINT, place INT, similar_movie_id BIGINT, similarity DOUBLE, factors ARRAY<FLOAT>",
    ),
    "als_newcomer_recommendations": (
        "user_id place",
        "user_id BIGINT, place INT, n_used BIGINT, movie_id BIGINT, prediction FLOAT, user_factors ARRAY<FLOAT>",
    ),
    "approx_catalog_recommendations": (
        "user_id place",
        f"{_RANKING_SCHEMA}, prediction FLOAT",
    ),
    "als_implicit_recommendations": (
        "user_id place",
        f"{_RANKING_SCHEMA}, score FLOAT, is_hit BOOLEAN",
    ),
    "als_holdout_evaluation": (
        "user_id movie_id",
        f"{_PAIR_SCHEMA}, rating INT, is_scored BOOLEAN, baseline DOUBLE, prediction FLOAT, rmse DOUBLE",
    ),
    "als_ranking_evaluation": (
        "user_id",
        "user_id BIGINT, n_liked INT, top_movies ARRAY<BIGINT>, n_hits INT, precision_at_20 DOUBLE, "
        "recall_at_20 DOUBLE, ndcg_at_20 DOUBLE",
    ),
    "als_cross_validation": (
        "reg_param test_fold",
        "reg_param DECIMAL(3, 2), test_fold INT, n_total BIGINT, n_test BIGINT, n_scored BIGINT, rmse DOUBLE, "
        "mean_rmse DOUBLE, is_best BOOLEAN",
    ),
    "recommender_refresh_job": (
        "batch_no",
        "batch_no INT, n_ratings BIGINT, n_validation BIGINT, candidate_rmse DOUBLE, serving_rmse DOUBLE, "
        "is_promoted BOOLEAN",
    ),
    "cold_start_rating_model": (
        "feed_id",
        f"feed_id BIGINT, {_PAIR_SCHEMA}, rating INT, status STRING, prediction DOUBLE",
    ),
    "stream_model_monitor": (
        "feed_id",
        f"feed_id BIGINT, batch_no INT, {_PAIR_SCHEMA}, rating INT, is_scored BOOLEAN, prediction FLOAT",
    ),
}


@pytest.fixture(scope="module")
def folder(larger_sample) -> Path:
    return Path(larger_sample.folder)


@pytest.fixture(scope="module")
def results(spark, folder):
    """Yield a future of (schema, rows) per query. Slow queries are listed last, so submit in reverse to start them first."""

    def run_query(name: str) -> tuple[StructType, pd.DataFrame]:
        result = QUERIES[name](spark, str(folder))
        return result.schema, result.toArrow().to_pandas()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in reversed(QUERIES)}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def result_of(results):
    return lambda name: results[name].result()[1]


@pytest.fixture(scope="module")
def vectors(result_of):
    """Return a function that looks up factor vectors for users or movies whose rating count exceeds a threshold."""

    def get_vectors(side: str, count_threshold: int = 0) -> dict:
        rows = result_of("als_model_factors").query(
            f"side == '{side}' and n_ratings > {count_threshold}"
        )
        return {
            entity_id: factors.astype(float)
            for entity_id, factors in zip(rows.entity_id, rows.factors)
        }

    return get_vectors


@pytest.fixture(scope="module")
def ratings(folder) -> pd.DataFrame:
    return pd.read_parquet(folder / "ratings.parquet").query("1 <= rating <= 5")


@pytest.fixture(scope="module")
def feed(folder) -> pd.DataFrame:
    return pd.read_parquet(folder / "rating_feed.parquet").query("1 <= rating <= 5")


@pytest.fixture(scope="module")
def latest(ratings) -> pd.DataFrame:
    return ratings.sort_values(
        ["rated_at", "rating"], na_position="first"
    ).drop_duplicates(PAIR_COLUMNS, keep="last")


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def assert_sampled_top_n(
    rows: pd.DataFrame, queries: dict, items: dict, n: int, excluded: set = frozenset()
) -> None:
    """Assert that the (query, rank, item, score) rows contain the top ``n`` items for every 20th query vector."""
    sampled = dict(sorted(queries.items())[::20])
    assert_top_n_by_dot_product(
        rows[rows.iloc[:, 0].isin(sampled)].itertuples(index=False),
        sampled,
        items,
        n,
        excluded,
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_has_expected_schema_and_unique_key(results, name):
    (schema, rows), (key, expected_ddl) = (
        results[name].result(),
        RESULT_KEYS_AND_SCHEMAS[name],
    )
    assert schema.simpleString() == StructType.fromDDL(expected_ddl).simpleString()
    assert len(rows) and not (key and rows.duplicated(key.split()).any())


def test_requested_users_get_top_twenty_from_all_movies(result_of, vectors, folder):
    requested_ids = set(pd.read_parquet(folder / "target_users.parquet").user_id)
    users = {
        user: vector
        for user, vector in vectors("user").items()
        if user in requested_ids
    }
    for rows in (
        result_of("als_recommendation_rows"),
        result_of("saved_model_requests_job").dropna(subset="place"),
    ):
        recommendations = rows[
            ["user_id", "place", "movie_id", "prediction"]
        ].itertuples(index=False)
        assert_top_n_by_dot_product(recommendations, users, vectors("movie"), 20)
    assert set(result_of("als_recommendation_lists").user_id) == set(users)


def test_batch_recommendations_exclude_rarely_rated_movies_inactive_users_and_seen_pairs(
    result_of, vectors, latest
):
    users = vectors("user")
    movies = vectors("movie", 100)
    seen = set(zip(latest.user_id, latest.movie_id))
    assert_sampled_top_n(
        result_of("als_all_user_recommendations").drop(columns="title"),
        users,
        movies,
        20,
        seen,
    )
    active_users = {
        user: users[user]
        for user, n_movies in latest.user_id.value_counts().items()
        if n_movies >= 20
    }
    assert_sampled_top_n(
        result_of("als_movie_audiences"),
        movies,
        active_users,
        10,
        {pair[::-1] for pair in seen},
    )


def test_similar_movies_have_highest_cosine_similarity(result_of, vectors):
    normalized = {
        movie: vector / np.linalg.norm(vector)
        for movie, vector in vectors("movie", 10).items()
    }
    assert_sampled_top_n(
        result_of("als_similar_movies"),
        normalized,
        normalized,
        10,
        {(movie, movie) for movie in normalized},
    )


def test_new_user_recommendations_use_feed_ratings_of_known_movies(
    result_of, ratings, feed
):
    eligible_ratings = feed[
        ~feed.user_id.isin(ratings.user_id) & feed.movie_id.isin(ratings.movie_id)
    ]
    used_counts = (
        result_of("als_newcomer_recommendations").groupby("user_id").n_used.max()
    )
    assert used_counts.to_dict() == eligible_ratings.user_id.value_counts().to_dict()


def test_approximate_recommendations_reach_90_percent_recall(result_of, vectors):
    actual = result_of("approx_catalog_recommendations")
    users = vectors("user")
    scores = (
        np.stack(list(users.values())) @ np.stack(list(vectors("movie").values())).T
    )
    score_cutoffs = dict(zip(users, np.partition(scores, -10)[:, -10]))
    assert (
        len(actual) == 10 * len(users)
        and np.mean(actual.prediction >= actual.user_id.map(score_cutoffs) - 0.001)
        >= 0.9
    )


def test_final_refresh_includes_all_merged_pairs(result_of, ratings, feed):
    decisions = result_of("recommender_refresh_job").sort_values("batch_no")
    assert decisions.batch_no.tolist() == sorted(set(feed.batch_no))
    assert decisions.n_ratings.iloc[-1] == len(
        pd.concat([ratings, feed]).drop_duplicates(PAIR_COLUMNS)
    )


def test_model_fits_training_data(result_of, ratings):
    factors = result_of("als_model_factors").set_index(["side", "entity_id"]).factors
    users, movies = (
        np.stack(factors[side].loc[ratings[f"{side}_id"]]) for side in ("user", "movie")
    )
    assert (
        rmse((users * movies).sum(axis=1) - ratings.rating) < 0.6 * ratings.rating.std()
    )


def test_predictions_correlate_with_feed_ratings(result_of, feed):
    scored = (
        result_of("als_pair_scores")
        .query("cold_start == 'drop'")
        .merge(feed, on=PAIR_COLUMNS)
    )
    monitored = result_of("stream_model_monitor")
    assert (len(monitored), monitored.is_scored.sum()) == (len(feed), len(scored))
    assert scored.prediction.corr(scored.rating) > 0.4
    responses = (
        result_of("saved_model_requests_job")
        .query("request == 'pair'")
        .merge(scored, on=PAIR_COLUMNS)
    )
    assert len(responses) == len(scored) and responses.prediction_x.equals(
        responses.prediction_y
    )
    assert monitored.prediction.corr(monitored.rating) > 0.4


def test_holdout_rmse_beats_mean_baseline(result_of, latest):
    scored = result_of("als_holdout_evaluation").query("is_scored")
    assert scored.rmse.iloc[0] < rmse(scored.baseline - scored.rating)
    best_param_folds = result_of("als_cross_validation").query("is_best")
    assert best_param_folds.n_test.sum() == len(latest)
    assert best_param_folds.mean_rmse.iloc[0] < latest.rating.std()


def test_implicit_hits_reach_40_percent_of_popularity_baseline(result_of, latest):
    holdout = result_of("als_holdout_evaluation")[PAIR_COLUMNS]
    training = pd.concat([latest[PAIR_COLUMNS], holdout]).drop_duplicates(keep=False)
    popular_movies = training.movie_id.value_counts().index.tolist()
    seen = training.groupby("user_id").movie_id.agg(set)
    baseline_hits = sum(
        len(
            test_movies
            & set(
                [
                    movie
                    for movie in popular_movies[: len(seen[user]) + 10]
                    if movie not in seen[user]
                ][:10]
            )
        )
        for user, test_movies in holdout.groupby("user_id").movie_id.agg(set).items()
    )
    assert result_of("als_implicit_recommendations").is_hit.sum() >= 0.4 * baseline_hits


def test_cold_start_predictions_beat_mean_baseline(result_of, ratings, feed):
    predicted = result_of("cold_start_rating_model")
    is_known = feed.user_id.isin(ratings.user_id) & feed.movie_id.isin(ratings.movie_id)
    assert sorted(predicted.feed_id) == sorted(feed.feed_id[~is_known])
    assert rmse(predicted.prediction - predicted.rating) < 0.95 * rmse(
        ratings.rating.mean() - predicted.rating
    )


def test_user_zero_predictions_are_close_to_actual_ratings(result_of):
    ranked = result_of("recommend_popular_movies_job")
    assert np.isfinite(ranked.prediction).all()
    assert ranked.query("abs(prediction - own_rating) > 1").empty


def test_segments_explain_at_least_25_percent_of_variance(result_of):
    users = result_of("user_taste_segments")
    shares = np.stack(users.genre_shares)
    centroids = pd.DataFrame(shares).groupby(users.segment).mean().to_numpy()
    min_distances = np.linalg.norm(shares[:, None] - centroids, axis=2).min(axis=1)
    assert np.mean(users.distance <= min_distances + 1e-12) >= 0.95
    assert (
        np.square(users.distance).sum()
        <= 0.75 * np.square(shares - shares.mean(axis=0)).sum()
    )


def test_most_rated_movie_estimates_are_within_error_bounds(result_of, ratings, feed):
    approx_counts = (
        result_of("approx_most_rated_movies").set_index("movie_id").approx_ratings
    )
    exact_counts = pd.concat([ratings.movie_id, feed.movie_id]).value_counts()
    assert set(exact_counts.index[exact_counts >= exact_counts.sum() / 1_000]) <= set(
        approx_counts.index
    )
    assert exact_counts[approx_counts.index].min() >= exact_counts.sum() / 2_000
    assert (
        approx_counts - exact_counts[approx_counts.index]
    ).abs().max() <= exact_counts.sum() / 2_000


def test_bot_is_flagged_and_suspect_rate_is_low(result_of):
    is_suspect = result_of("account_suspicion_scores").set_index("user_id").is_suspect
    assert is_suspect[13]
    assert is_suspect.mean() < 0.1
