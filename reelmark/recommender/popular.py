"""Popularity-based recommendations that need no trained model."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    get,
    getbit,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
)

from reelmark.operators.ranking import number_rows, top_n_per_group
from reelmark.operators.ratings import (
    PAIR_KEY,
    movie_totals,
    filter_count_above,
    rated_pairs,
    valid_ratings,
)
from reelmark.operators.skew import hash_bucket, explode_buckets
from reelmark.session import shuffle_partitions
from reelmark.storage.scratch import materialize, materialize_with_metrics
from reelmark.thresholds import CANDIDATE_THRESHOLD

# Number of top-ranked movies (the head) in a user's seen bitmask, which must fit in a positive 64-bit integer.
HEAD_MOVIES = 62


def pair_with_candidates(
    ratings: DataFrame, users: DataFrame, candidate_above: int = CANDIDATE_THRESHOLD
) -> DataFrame:
    """Cross join ``users`` with the popular movies and flag the pairs that are ``already_rated``.

    Candidates are hashed into one bucket per task and users are replicated to every bucket, so
    the output is spread evenly across tasks and neither side has to fit in memory.
    """
    n_buckets = shuffle_partitions(ratings.sparkSession)
    candidates = filter_count_above(movie_totals(ratings), candidate_above)
    target_users = users.select("user_id").distinct()
    seen_pairs = rated_pairs(ratings.join(users, "user_id", "left_semi")).withColumn(
        "already_rated", lit(True)
    )
    return (
        candidates.withColumn("tile", hash_bucket(["movie_id"], n_buckets))
        .join(
            target_users.withColumn("tile", explode_buckets(n_buckets)).hint("merge"),
            "tile",
        )
        .join(seen_pairs, PAIR_KEY, "left")
        .select(
            *PAIR_KEY, "n_ratings", isnotnull("already_rated").alias("already_rated")
        )
    )


def recommend_top_unseen(
    ratings: DataFrame,
    users: DataFrame,
    n: int = 20,
    candidate_above: int = CANDIDATE_THRESHOLD,
) -> DataFrame:
    """Return the ``n`` highest-rated popular movies that each user in ``users`` has not rated.

    All users share one global ranking, and its head is enough for nearly all of them. Only users who have
    seen too much of the head fall back to the full ranking.
    """
    candidates = filter_count_above(movie_totals(ratings), candidate_above).select(
        "movie_id", "avg_rating"
    )
    ranking = number_rows(candidates, [desc("avg_rating"), "movie_id"], "position")
    head = broadcast(ranking.filter(col("position") <= HEAD_MOVIES))

    has_enough_unseen = bit_count("seen_bits") <= HEAD_MOVIES - n
    seen_bitmasks, metrics = materialize_with_metrics(
        _build_seen_bitmask(ratings, users, head), n_beyond=count_if(~has_enough_unseen)
    )
    results = [
        _find_unseen_in_head(seen_bitmasks.filter(has_enough_unseen), n).join(
            head, "position"
        )
    ]
    if metrics["n_beyond"]:
        results.append(
            _find_unseen_in_full_ranking(
                ratings,
                materialize(seen_bitmasks.filter(~has_enough_unseen)),
                ranking,
                n,
            )
        )
    return reduce(DataFrame.unionByName, results).select(
        "user_id", "place", "movie_id", "avg_rating"
    )


def _build_seen_bitmask(
    ratings: DataFrame, users: DataFrame, head: DataFrame
) -> DataFrame:
    """Build each user's ``seen_bits``, a bitmask of the head movies they rated, with the top movie in the lowest bit."""
    head_ratings = valid_ratings(ratings).join(head, "movie_id")
    return (
        head_ratings.selectExpr(
            "user_id",
            "shiftleft(1L, int(position - 1)) AS seen_bit",
            "false AS is_requested",
        )
        .unionByName(
            users.selectExpr("user_id", "0L AS seen_bit", "true AS is_requested")
        )
        .groupBy("user_id")
        .agg(
            bit_or("seen_bit").alias("seen_bits"),
            bool_or("is_requested").alias("is_requested"),
        )
        .filter("is_requested")
        .drop("is_requested")
    )


def _find_unseen_in_head(seen_bitmasks: DataFrame, n: int) -> DataFrame:
    """Return each user's first ``n`` unseen positions, with their per-user rank as ``place``."""
    n_seen_before = expr("bit_count(seen_bits & (shiftleft(1L, position) - 1))")
    return (
        seen_bitmasks.withColumn(
            "position", explode(sequence(lit(1), bit_count("seen_bits") + n))
        )
        .withColumn("place", col("position") - n_seen_before)
        .filter((getbit("seen_bits", col("position") - 1) == 0) & (col("place") <= n))
        .select("user_id", "place", "position")
    )


def _find_unseen_in_full_ranking(
    ratings: DataFrame, users: DataFrame, ranking: DataFrame, n: int
) -> DataFrame:
    """Return each user's first ``n`` unseen rows of the ranking, with their per-user rank as ``place``.

    This is a gaps-and-islands problem: unseen movies form the gaps between a user's rated positions. Only the
    first ``n`` gaps are needed, so no task has to hold all ratings of a user who has seen nearly everything.
    """
    seen = (
        valid_ratings(ratings)
        .join(users, "user_id", "left_semi")
        .join(ranking, "movie_id")
    )
    return (
        _find_first_gaps(seen.select("user_id", "position"), users, n)
        .select("user_id", posexplode(_positions_in_gaps(n)).alias("index", "position"))
        .selectExpr("user_id", "index + 1 AS place", "position")
        .join(ranking, "position")
    )


def _find_first_gaps(seen_positions: DataFrame, users: DataFrame, n: int) -> DataFrame:
    """Return the boundaries of the first ``n`` gaps in each user's seen positions, as ``edges``.

    For example, seen positions 1, 2 and 5 give [3, 5, 6]: the gap [3, 5) and an unbounded gap starting at 6.
    """
    # Add a sentinel at position 0 for every user so that the first gap has a start boundary.
    seen_positions = seen_positions.unionByName(
        users.selectExpr("user_id", "0L AS position")
    )
    boundaries = (
        seen_positions.selectExpr(
            "user_id", "stack(2, position, false, position + 1, true) AS (edge, opens)"
        )
        .groupBy("user_id", "edge")
        .agg((F.min("opens") == F.max("opens")).alias("is_edge"))
        .filter("is_edge AND edge > 0")
    )
    return (
        top_n_per_group(boundaries, ["user_id"], 2 * n, ["edge"])
        .groupBy("user_id")
        .agg(sort_array(collect_list("edge")).alias("edges"))
    )


def _positions_in_gaps(n: int) -> Column:
    """Return the first ``n`` positions inside the gaps bounded by ``edges``."""
    boundaries = col("edges")

    def expand_gap(index: Column) -> Column:
        return sequence(
            boundaries[index],
            least(get(boundaries, index + 1), boundaries[index] + n) - 1,
        )

    start_indices = sequence(lit(0), size(boundaries) - 1, lit(2))
    return F.slice(flatten(transform(start_indices, expand_gap)), 1, n)
