"""Jobs that train on raw rating files and generate recommendations for one user.

Each job saves its ``model``, writes the user's ratings to ``history`` and quarantines invalid lines
in ``rejected``; with ``strict``, any invalid line fails the job before training starts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, desc, lit

from reelmark.functions.text import join_fields
from reelmark.functions.vectors import dot
from reelmark.operators.catalog import (
    require_titles,
    title_or_id,
    top_movies,
    with_titles,
)
from reelmark.operators.ranking import Order, number_rows
from reelmark.operators.ratings import PAIR_KEY, filter_count_above
from reelmark.recommender.lists import as_lists
from reelmark.recommender.model import Model
from reelmark.recommender.training import train
from reelmark.session import run_concurrently
from reelmark.sources.catalog_lines import parse_titles, build_title_lookup
from reelmark.sources.lines import (
    filter_accepted,
    quarantine,
    read_lines,
    rejected,
    materialize_parsed_rows,
)
from reelmark.sources.rating_lines import parse_whitespace_valid, parse_strict
from reelmark.storage.files import publishing, write_summary
from reelmark.storage.scratch import materialize, materialize_with_metrics
from reelmark.storage.text import write_lines, write_top_report
from reelmark.thresholds import CANDIDATE_THRESHOLD


def recommend_popular_movies(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    output: str,
    user: int = 0,
    n: int = 20,
    candidate_above: int = CANDIDATE_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Rank popular movies for a user and report the top ``n``, with ASCII-only titles.

    Reads whitespace-delimited files, where a missing rating shifts the timestamp into the rating field.
    Lines with out-of-range ratings are therefore rejected; all other ratings are used for training as is.

    With ``strict``, the job also fails if a reported movie has no title in the catalog. Returns all
    candidates, or no rows if the user has no ratings.
    """
    with publishing(spark, output) as staging_dir:
        catalog = read_lines(spark, catalog_path)
        parsed, titles = run_concurrently(
            spark,
            lambda: materialize_parsed_rows(
                parse_whitespace_valid(read_lines(spark, ratings_path)),
                *PAIR_KEY,
                "rating",
            ),
            lambda: materialize(
                build_title_lookup(catalog).selectExpr(
                    "movie_id", "ascii_title AS title"
                )
            ),
        )
        ratings = _quarantine_rejected_lines(parsed, catalog, staging_dir, strict)
        model, history = run_concurrently(
            spark,
            lambda: train(ratings, f"{staging_dir}/model"),
            lambda: _write_history(ratings, titles, user, staging_dir),
        )

        user_ratings = history.groupBy("movie_id").agg(
            avg("rating").alias("own_rating")
        )
        candidates = with_titles(
            filter_count_above(_score_movies_for_user(model, user), candidate_above),
            titles,
        )
        enriched_candidates = candidates.join(user_ratings, "movie_id", "left").select(
            "movie_id", "title", "n_ratings", "own_rating", "prediction"
        )
        ranked = number_rows(
            enriched_candidates, _order_by_prediction_desc()
        ).withColumns(
            {"place": col("place").cast("int"), "recommended": col("place") <= n}
        )
        recommendations = ranked.filter("recommended")
        if strict:
            require_titles(history)
            require_titles(recommendations)
        write_top_report(
            recommendations,
            join_fields("\t", title_or_id(), "prediction"),
            f"{staging_dir}/report.txt",
        )
    return ranked


def recommend_all_movies(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    output: str,
    user: int = 0,
    n: int = 20,
    n_short: int = 10,
    candidate_above: int = CANDIDATE_THRESHOLD,
    strict: bool = False,
) -> DataFrame:
    """Recommend the top ``n`` and top ``n_short`` of all rated movies to a user, from strictly parsed files.

    Each list is written as a single array to ``top_<n>`` and as text with titles to ``top_<n>.txt``. Movies with
    few ratings tend to rank highest, so the scores of popular movies are also written to ``candidate_scores``.
    """
    with publishing(spark, output) as staging_dir:
        catalog = read_lines(spark, catalog_path)
        parsed, (titles, catalog_metrics) = run_concurrently(
            spark,
            lambda: materialize_parsed_rows(
                parse_strict(read_lines(spark, ratings_path)), *PAIR_KEY, "rating"
            ),
            lambda: materialize_with_metrics(
                build_title_lookup(catalog).select("movie_id", "title")
            ),
        )
        write_summary(spark, staging_dir, n_catalog_movies=catalog_metrics["n_rows"])
        ratings = _quarantine_rejected_lines(parsed, catalog, staging_dir, strict)
        model, _ = run_concurrently(
            spark,
            lambda: train(ratings, f"{staging_dir}/model"),
            lambda: _write_history(ratings, titles, user, staging_dir),
        )

        scores = _score_movies_for_user(model, user)
        candidates = filter_count_above(scores, candidate_above).select(
            *PAIR_KEY, "prediction"
        )
        recommendations, _ = run_concurrently(
            spark,
            lambda: materialize(
                top_movies(scores, titles, max(n, n_short), _order_by_prediction_desc())
            ),
            lambda: candidates.write.parquet(f"{staging_dir}/candidate_scores"),
        )
        run_concurrently(
            spark,
            *(
                partial(_write_recommendations, recommendations, length, staging_dir)
                for length in {n, n_short}
            ),
        )
    return recommendations.filter(col("place") <= n).select(
        "place",
        "movie_id",
        "title",
        "n_ratings",
        "prediction",
        "user_factors",
        "movie_factors",
    )


def _order_by_prediction_desc() -> Order:
    return [desc("prediction"), "movie_id"]


def _quarantine_rejected_lines(
    parsed: DataFrame, catalog: DataFrame, draft: str, strict: bool
) -> DataFrame:
    """Quarantine the invalid lines of both inputs and return the accepted ratings."""
    quarantine(
        rejected(parsed).unionByName(rejected(parse_titles(catalog))), draft, strict
    )
    return filter_accepted(parsed)


def _write_history(
    ratings: DataFrame, titles: DataFrame, user: int, draft: str
) -> DataFrame:
    history = with_titles(ratings.filter(col("user_id") == user), titles)
    write_lines(
        history, join_fields("\t", "movie_id", "title", "rating"), f"{draft}/history"
    )
    return history


def _score_movies_for_user(model: Model, user: int) -> DataFrame:
    """Return every movie in the model with its ``prediction`` for one user; no rows if the user is unknown."""
    user_factors = model.users.filter(col("user_id") == user).select("factors").scalar()
    return (
        model.movies.withColumnRenamed("factors", "movie_factors")
        .withColumns(
            {"user_id": lit(user).cast("bigint"), "user_factors": user_factors}
        )
        .filter("user_factors IS NOT NULL")
        .withColumn(
            "prediction",
            dot("user_factors", "movie_factors", model.settings.rank).cast("float"),
        )
    )


def _write_recommendations(best: DataFrame, length: int, draft: str) -> None:
    recommendations = best.filter(col("place") <= length)
    as_lists(recommendations).write.parquet(f"{draft}/top_{length}")
    line = join_fields(" : ", title_or_id(), "prediction")
    write_top_report(recommendations, line, f"{draft}/top_{length}.txt")
