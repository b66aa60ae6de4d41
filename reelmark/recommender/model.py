"""A matrix factorization model that scores a user-movie pair by the dot product of their factor vectors."""

import json
import math
from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, isnull, lit, when

from reelmark.functions.vectors import dot
from reelmark.operators.ratings import union_entities, select_side
from reelmark.operators.skew import can_broadcast
from reelmark.recommender.lookup import with_vectors
from reelmark.storage.files import publishing, read_text_file, write_text_file
from reelmark.storage.scratch import materialize_with_metrics

VECTORS_SCHEMA = "side STRING, entity_id BIGINT, n_ratings BIGINT, factors ARRAY<FLOAT>"

ColdStart = Literal["null", "nan", "drop"]


@dataclass(frozen=True)
class ALSSettings:
    """Hyperparameters for alternating least squares (ALS).

    An ``implicit`` model learns which movies a user rates rather than the rating values,
    and treats a higher rating as higher confidence.
    """

    rank: int = 10
    iterations: int = 5
    regularization: float = 0.01
    implicit: bool = False
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularization <= 0:
            raise ValueError("rank, iterations and regularization must be positive")


@dataclass(frozen=True)
class Model:
    """The factor ``vectors`` of all users and movies in the training data, keyed by their original 64-bit ids."""

    vectors: DataFrame
    settings: ALSSettings

    @property
    def users(self) -> DataFrame:
        """User vectors, with columns ``user_id``, ``n_ratings`` (training row count) and ``factors``."""
        return select_side(self.vectors, "user")

    @property
    def movies(self) -> DataFrame:
        """Movie vectors, with columns ``movie_id``, ``n_ratings`` (training row count) and ``factors``."""
        return select_side(self.vectors, "movie")

    def save(self, path: str) -> "Model":
        """Write the model atomically to a new directory and return it reloaded from there."""
        spark = self.vectors.sparkSession
        with publishing(spark, path) as staging_path:
            self.vectors.write.parquet(f"{staging_path}/vectors")
            write_text_file(
                spark,
                f"{staging_path}/settings.json",
                json.dumps(asdict(self.settings)),
            )
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load a model written by :meth:`save`."""
        settings = ALSSettings(
            **json.loads(read_text_file(spark, f"{path}/settings.json"))
        )
        return cls(
            spark.read.schema(VECTORS_SCHEMA).parquet(f"{path}/vectors"), settings
        )

    def for_pairs(self, pairs: DataFrame) -> "Model":
        """Return a model pruned to the vectors needed to score ``pairs``, with the same predictions for them.

        The user or movie side is left unpruned if ``pairs`` has too many of its distinct ids to broadcast.
        """

        def prune_vectors(vectors: DataFrame, key: str) -> DataFrame:
            ids, metrics = materialize_with_metrics(pairs.select(key).distinct())
            return (
                vectors.join(broadcast(ids), key, "left_semi")
                if can_broadcast(metrics["n_rows"], 1)
                else vectors
            )

        return Model(
            union_entities(
                prune_vectors(self.users, "user_id"),
                prune_vectors(self.movies, "movie_id"),
            ),
            self.settings,
        )

    def score(
        self, pairs: DataFrame, cold_start: ColdStart = "null", in_blocks: bool = False
    ) -> DataFrame:
        """Add an unclipped ``prediction`` and a ``status`` to each user-movie pair.

        The status is ``scored``, ``new_user``, ``new_movie`` or ``both_new``. ``cold_start`` controls
        whether a pair that cannot be scored gets null, gets NaN or is dropped.

        ``in_blocks`` returns the same rows but shuffles less data when a saved model is too large to broadcast.
        It works best on a materialized table with many users and a few pairs per user.
        """
        status = (
            when(isnull("_user") & isnull("_movie"), "both_new")
            .when(isnull("_user"), "new_user")
            .when(isnull("_movie"), "new_movie")
            .otherwise("scored")
        )
        prediction = dot("_user", "_movie", self.settings.rank).cast("float")
        if in_blocks:
            joined = with_vectors(pairs, self.users, self.movies)
        else:
            joined = pairs.join(
                self.movies.selectExpr("movie_id", "factors AS _movie"),
                "movie_id",
                "left",
            )
            joined = joined.join(
                self.users.selectExpr("user_id", "factors AS _user"), "user_id", "left"
            )
        scored = joined.select(
            *pairs.columns, status.alias("status"), prediction.alias("prediction")
        )
        return apply_cold_start(scored, cold_start)


def apply_cold_start(scored: DataFrame, cold_start: ColdStart) -> DataFrame:
    """Apply a cold-start policy to the null predictions from :meth:`Model.score`."""
    if cold_start == "null":
        return scored
    if cold_start == "nan":
        return scored.withColumn(
            "prediction", coalesce("prediction", lit(math.nan).cast("float"))
        )
    if cold_start == "drop":
        return scored.filter("status = 'scored'")
    raise ValueError(f"unknown cold-start policy {cold_start!r}")
