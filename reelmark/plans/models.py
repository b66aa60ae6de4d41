"""Queries that train, apply and evaluate matrix factorization models. Each query trains its own model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelmark.jobs.models import serve_requests, evaluate_rankings, train_model
from reelmark.operators.catalog import materialize_with_titles
from reelmark.operators.ratings import PAIR_KEY, valid_ratings
from reelmark.recommender import lists, serving
from reelmark.recommender.baseline import predict_cold_pairs
from reelmark.recommender.evaluation import Holdout, cross_validate
from reelmark.recommender.model import Model, ALSSettings, apply_cold_start
from reelmark.recommender.training import train
from reelmark.sources.dataset import Dataset
from reelmark.storage.scratch import materialize, scratch_path


def _trained(data: Dataset) -> Model:
    return train(valid_ratings(data.ratings), is_stored=True)


def als_model_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user and movie latent factors, read back from the saved model."""
    return train_model(
        Dataset(spark, data_dir).ratings, scratch_path(spark, "model"), is_stored=True
    )


def als_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed's user-movie pairs with both cold-start strategies, "nan" and "drop"."""
    data = Dataset(spark, data_dir)
    scored = materialize(
        _trained(data)
        .for_pairs(data.rating_feed)
        .score(data.rating_feed.select(*PAIR_KEY).distinct())
    )
    nan_strategy_scores, drop_strategy_scores = (
        apply_cold_start(scored, strategy).select(
            lit(strategy).alias("cold_start"), "*"
        )
        for strategy in ("nan", "drop")
    )
    return nan_strategy_scores.unionByName(drop_strategy_scores)


def als_recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one top-20 recommendation list per target user, using all rated movies as candidates."""
    data = Dataset(spark, data_dir)
    return lists.as_lists(lists.recommend_from_all(_trained(data), data.target_users))


def als_recommendation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the target users' recommendation lists into one row per user and rank, with titles for display."""
    recommendations = lists.as_rows(als_recommendation_lists(spark, data_dir))
    with_titles = materialize_with_titles(
        recommendations, Dataset(spark, data_dir).movies
    )
    return with_titles.select("user_id", "place", "movie_id", "title", "prediction")


def saved_model_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed's user-movie pairs and generate target user recommendations from the same saved model."""
    data = Dataset(spark, data_dir)
    model_path = scratch_path(spark, "model")
    train_model(data.ratings, model_path, is_stored=True)
    model = Model.load(spark, model_path)
    return serve_requests(
        model,
        data.target_users,
        data.rating_feed,
        data.movies,
        scratch_path(spark, "answers"),
    )


def als_all_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each user's top 20 unseen movies, using frequently rated movies as candidates."""
    data = Dataset(spark, data_dir)
    return serving.publish_recommendations(
        _trained(data), data.ratings, data.movies, scratch_path(spark, "lists")
    )


def als_movie_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each frequently rated movie, return the 10 highest-scoring active users who have not rated it."""
    data = Dataset(spark, data_dir)
    return lists.audiences(_trained(data), data.ratings)


def als_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each popular movie's 10 nearest neighbors in the latent factor space."""
    return lists.closest_movies(_trained(Dataset(spark, data_dir)))


def als_newcomer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 20 movies to each user found only in the feed, using the saved model and their first ratings."""
    data = Dataset(spark, data_dir)
    return lists.recommend_to_newcomers(_trained(data), data.rating_feed)


def approx_catalog_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top 10 among all rated movies by scoring only a candidate shortlist."""
    return lists.recommend_from_shortlist(_trained(Dataset(spark, data_dir)))


def als_implicit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 movies per active user with implicit ALS and check them against the user's latest ratings."""
    return Holdout.of(
        Dataset(spark, data_dir).ratings, settings=ALSSettings(implicit=True)
    ).hits()


def als_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions and errors for each active user's 10 latest ratings, with a mean baseline."""
    return Holdout.of(Dataset(spark, data_dir).ratings).predictions()


def als_ranking_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user ranking metrics for top-20 recommendations against the movies the user later liked."""
    return evaluate_rankings(
        Dataset(spark, data_dir).ratings, scratch_path(spark, "ranking")
    )


def als_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 5-fold cross-validation error for three regularization values, flagging the final model's value."""
    report = cross_validate(
        Dataset(spark, data_dir).ratings, scratch_path(spark, "model")
    )
    return report.withColumn("reg_param", col("reg_param").cast("decimal(3,2)"))


def recommender_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the retrained model with the serving model per feed batch and report whether it was promoted."""
    data = Dataset(spark, data_dir)
    return serving.refresh(
        data.ratings, data.rating_feed, data.movies, scratch_path(spark, "serving")
    )


def cold_start_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the feed ratings whose user or movie is missing from the stored ratings."""
    data = Dataset(spark, data_dir)
    feed_ratings = valid_ratings(data.rating_feed).select(
        "feed_id", *PAIR_KEY, "rating"
    )
    return predict_cold_pairs(feed_ratings, data.ratings, data.raters, data.movies)
