"""Jobs that train the recommender on stored ratings, run batch inference and evaluate it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from reelmark.errors import RejectedLinesError
from reelmark.functions.text import parse_integer
from reelmark.functions.vectors import dot
from reelmark.operators.catalog import with_titles
from reelmark.operators.ratings import PAIR_KEY, valid_ratings
from reelmark.operators.skew import add_shuffle_boundary
from reelmark.recommender.evaluation import Holdout
from reelmark.recommender.lists import recommend_from_all
from reelmark.recommender.model import Model, ALSSettings
from reelmark.recommender.training import train
from reelmark.session import run_concurrently
from reelmark.sources.catalog_lines import build_title_lookup
from reelmark.sources.lines import field, read_lines, with_fields
from reelmark.sources.rating_lines import whitespace_fields
from reelmark.storage.files import publishing, write_summary
from reelmark.storage.scratch import materialize, write_with_metrics
from reelmark.thresholds import CANDIDATE_THRESHOLD

ANSWERS_SCHEMA = (
    "request STRING, user_id BIGINT, movie_id BIGINT, place INT, title STRING, prediction FLOAT, "
    "user_factors ARRAY<FLOAT>, movie_factors ARRAY<FLOAT>"
)


def train_model(
    ratings: DataFrame,
    output: str,
    settings: ALSSettings = ALSSettings(),
    is_stored: bool = False,
) -> DataFrame:
    """Train on all valid ratings and save the model for downstream jobs. Returns the saved factor vectors."""
    return train(valid_ratings(ratings), output, settings, is_stored).vectors


def serve_requests(
    model: Model,
    users: DataFrame,
    pairs: DataFrame,
    movies: DataFrame,
    output: str,
    n: int = 20,
) -> DataFrame:
    """Score the requested ``pairs`` and recommend the top ``n`` of all movies to the requested ``users``.

    Needs no ratings and does not modify the model. Unknown users and movies are omitted. Writes
    ``pair_scores`` and ``lists``, with titles and the factor vectors for each score, and returns their union.
    """
    spark = model.vectors.sparkSession
    requests = {
        "pair_scores": pairs.select(*PAIR_KEY)
        .distinct()
        .selectExpr("'pair' AS request", *PAIR_KEY, "int(NULL) AS place"),
        "lists": recommend_from_all(model, users, n).selectExpr(
            "'list' AS request", *PAIR_KEY, "place", "prediction"
        ),
    }

    def build_responses(request_df: DataFrame) -> DataFrame:
        score = (
            dot("user_factors", "movie_factors", model.settings.rank)
            .cast("float")
            .alias("prediction")
        )
        prediction = "prediction" if "prediction" in request_df.columns else score
        request_df = materialize(request_df)
        model_subset = model.for_pairs(request_df)
        movies_with_titles = with_titles(
            model_subset.movies.selectExpr("movie_id", "factors AS movie_factors"),
            movies,
        )
        return (
            request_df.join(
                model_subset.users.selectExpr("user_id", "factors AS user_factors"),
                "user_id",
            )
            .join(add_shuffle_boundary(movies_with_titles), "movie_id")
            .select(
                "request",
                *PAIR_KEY,
                "place",
                "title",
                prediction,
                "user_factors",
                "movie_factors",
            )
        )

    with publishing(spark, output) as staging_dir:
        write_tasks = (
            partial(build_responses(df).write.parquet, f"{staging_dir}/{name}")
            for name, df in requests.items()
        )
        run_concurrently(spark, *write_tasks)
    return spark.read.schema(ANSWERS_SCHEMA).parquet(
        *(f"{output}/{name}" for name in requests)
    )


def ask_model(
    spark: SparkSession,
    model: Model,
    requests_path: str,
    output: str,
    catalog_path: str = "",
    n: int = 20,
) -> DataFrame:
    """Serve the requests in a text file from a saved model, without retraining.

    A line with a user ID requests their top ``n`` movies; a line with a user ID and a movie ID requests that
    pair's score. Any other non-blank line fails the job. Titles come from the catalog file, if one is given.
    """
    id_columns = {
        name: parse_integer(field(index)) for index, name in enumerate(PAIR_KEY)
    }
    requests = materialize(
        with_fields(
            read_lines(spark, requests_path), fields=whitespace_fields()
        ).withColumns(id_columns)
    )
    if invalid_row := requests.filter(
        "size(fields) <> int(user_id IS NOT NULL) + int(movie_id IS NOT NULL)"
    ).first():
        raise RejectedLinesError(
            f"{invalid_row.file_name}: not a request: {invalid_row.line!r}"
        )
    empty_titles = spark.createDataFrame([], "movie_id BIGINT, title STRING").limit(0)
    titles = (
        build_title_lookup(read_lines(spark, catalog_path))
        if catalog_path
        else empty_titles
    )
    return serve_requests(
        model,
        requests.filter("size(fields) = 1"),
        requests.filter("size(fields) = 2"),
        titles,
        output,
        n,
    )


def evaluate_rankings(
    ratings: DataFrame,
    output: str,
    n: int = 20,
    candidate_above: int = CANDIDATE_THRESHOLD,
    settings: ALSSettings = ALSSettings(),
) -> DataFrame:
    """Evaluate top-``n`` recommendations against the held-out movies that users later liked.

    Writes the ``model``, per-user metrics to ``users`` and their means to ``summary.json``.
    """
    spark = ratings.sparkSession
    with publishing(spark, output) as staging_dir:
        user_metrics = Holdout.of(
            ratings, f"{staging_dir}/model", settings
        ).ranking_quality(n, candidate_above)
        mean_exprs = {
            f"mean_{name}": avg(f"{name}_at_{n}")
            for name in ("precision", "recall", "ndcg")
        }
        summary = dict(
            write_with_metrics(user_metrics, f"{staging_dir}/users", **mean_exprs)[1]
        )
        write_summary(
            spark, staging_dir, list_length=n, n_users=summary.pop("n_rows"), **summary
        )
    return spark.read.schema(user_metrics.schema).parquet(f"{output}/users")
