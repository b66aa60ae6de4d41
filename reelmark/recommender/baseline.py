"""Baseline predictor that models a rating as the global mean plus a movie bias and a user bias."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    lower,
    split,
    transform,
    trim,
    when,
)

from reelmark.operators.catalog import release_year, genre_flag_indices
from reelmark.operators.ratings import (
    PAIR_KEY,
    union_entities,
    select_side,
    valid_ratings,
)
from reelmark.operators.skew import RatingJoins, materialize_by_user
from reelmark.session import run_concurrently
from reelmark.storage.scratch import materialize, materialize_with_metrics
from reelmark.thresholds import MAX_RATING, MIN_RATING, NEUTRAL_RATING, MAX_AGE, MIN_AGE

# Feature hashing uses a fixed dimension, so free-text profile fields cannot grow the model.
_N_HASHED_FEATURES = 512


def fit_biases(ratings: DataFrame, iterations: int = 5, damping: int = 10) -> DataFrame:
    """Fit the ``bias`` of every user and movie relative to ``overall_avg``.

    ``ratings`` must be materialized, with one rating per user-movie pair. Movie and user biases are
    alternately set to the mean residual given the other side's biases. ``damping`` is a pseudo-count
    that shrinks biases with few ratings toward zero.
    """
    if iterations < 1:
        raise ValueError("iterations must be positive")
    joins, (global_mean,) = run_concurrently(
        ratings.sparkSession,
        lambda: RatingJoins(ratings),
        ratings.select(avg("rating")).first,
    )
    global_mean_col = lit(global_mean).cast("double")

    def compute_biases(key: str, with_other_bias: DataFrame) -> DataFrame:
        bias = F.sum(col("rating") - global_mean_col - col("bias")) / (
            count("*") + damping
        )
        return with_other_bias.groupBy(key).agg(
            count("*").alias("n_ratings"), bias.alias("bias")
        )

    with_user_bias = ratings.withColumn("bias", lit(0.0))
    for _ in range(iterations):
        movie_biases = compute_biases("movie_id", with_user_bias)
        user_biases = compute_biases(
            "user_id", joins.join(ratings, movie_biases.drop("n_ratings"), "movie_id")
        )
        with_user_bias = joins.join(ratings, user_biases.drop("n_ratings"), "user_id")
    return union_entities(user_biases, movie_biases).withColumn(
        "overall_avg", global_mean_col
    )


def predict_cold_pairs(
    pairs: DataFrame, ratings: DataFrame, raters: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the cold-start pairs with a ``status`` and a ``prediction`` clipped to the rating scale.

    A pair is cold-start if its user or movie is missing from ``ratings``. Known users and movies use
    their fitted bias. Biases for new ones are imputed from the user's profile or the movie's genres and
    decade, by a regression trained on the known ones. A user's repeated ratings of a movie are averaged.
    """
    mean_per_pair = avg("rating").alias("rating")
    pair_ratings = materialize_by_user(
        valid_ratings(ratings), lambda df: df.groupBy(*PAIR_KEY).agg(mean_per_pair)
    )
    biases, metrics = materialize_with_metrics(
        fit_biases(pair_ratings, iterations=2, damping=3), mean=F.max("overall_avg")
    )
    user_biases, movie_biases = run_concurrently(
        ratings.sparkSession,
        lambda: _impute_biases(
            biases, "user", raters.select("user_id", _profile_features())
        ),
        lambda: _impute_biases(
            biases, "movie", movies.select("movie_id", _movie_features())
        ),
    )
    global_mean = metrics["mean"] or NEUTRAL_RATING
    raw_prediction = (
        expr("coalesce(user_bias, 0) + coalesce(movie_bias, 0)") + global_mean
    )
    status = when(col("is_known_user"), "new_movie").when(
        col("is_known_movie"), "new_user"
    )
    return (
        pairs.join(user_biases, "user_id", "left")
        .join(movie_biases, "movie_id", "left")
        .filter("(is_known_user AND is_known_movie) IS NOT TRUE")
        .select(
            *pairs.columns,
            status.otherwise("both_new").alias("status"),
            greatest(lit(MIN_RATING), least(lit(MAX_RATING), raw_prediction)).alias(
                "prediction"
            ),
        )
    )


def _encode_features(*token_arrays: Column, **named_features: Column) -> Column:
    """Encode features as a newline-delimited string of ``name=value`` tokens, skipping null values."""
    tokens = (concat(lit(f"{name}="), value) for name, value in named_features.items())
    return concat_ws("\n", *token_arrays, *tokens).alias("traits")


def _profile_features() -> Column:
    age_bucket = when(col("age").between(MIN_AGE, MAX_AGE), expr("age div 10"))
    return _encode_features(
        age=age_bucket,
        gender=lower(trim("gender")),
        occupation=lower(trim("occupation")),
    )


def _movie_features() -> Column:
    genres = transform(genre_flag_indices(), lambda index: concat(lit("genre="), index))
    return _encode_features(genres, decade=floor(release_year() / 10))


def _impute_biases(
    biases: DataFrame, side: str, entity_features: DataFrame
) -> DataFrame:
    """Return ``<side>_bias`` and ``is_known_<side>`` for each entity with a fitted bias or ``traits`` to impute it."""
    key = f"{side}_id"
    entities = materialize(
        select_side(biases, side).drop("overall_avg").join(entity_features, key, "full")
    )
    return entities.join(_predict_biases(entities), "traits", "left").selectExpr(
        key,
        f"coalesce(bias, expected) AS {side}_bias",
        f"bias IS NOT NULL AS is_known_{side}",
    )


def _predict_biases(entities: DataFrame) -> DataFrame:
    """Predict the ``expected`` bias for each distinct ``traits`` value using ridge regression on the known biases.

    Rows with identical features are aggregated into one weighted mean, so the regression fits far fewer rows.
    """
    weight = log1p("n_ratings")
    feature_groups, metrics = materialize_with_metrics(
        entities.filter("traits IS NOT NULL")
        .groupBy("traits")
        .agg(
            F.sum(weight).alias("weight"),
            (F.sum(weight * col("bias")) / F.sum(weight)).alias("bias"),
        ),
        n_known=count("bias"),
    )
    if not metrics["n_known"]:
        return feature_groups.selectExpr("traits", "0D AS expected")
    hasher = HashingTF(
        inputCol="lines", outputCol="features", numFeatures=_N_HASHED_FEATURES
    )
    features = hasher.transform(
        feature_groups.withColumn("lines", split("traits", "\n"))
    )
    regression = LinearRegression(
        labelCol="bias", weightCol="weight", regParam=0.1, solver="normal"
    )
    model = regression.fit(features.filter("bias IS NOT NULL"))
    return materialize(
        model.transform(features).selectExpr("traits", "prediction AS expected")
    )
