"""Find users who rated nearly the same movies, using MinHash and locality-sensitive hashing (LSH).

Users with identical movie sets are deduplicated to one representative, so each group of duplicates is hashed
and verified once. Exact similarity is computed only for representatives that share a signature band.

``pairs`` must contain distinct user-movie pairs. It is read several times, so it should be materialized.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, expr, min_by

from reelmark.operators.ratings import PAIR_KEY
from reelmark.operators.skew import (
    HotKeys,
    hash_bucket,
    explode_buckets,
    add_shuffle_boundary,
)
from reelmark.storage.scratch import materialize, materialize_with_metrics
from reelmark.thresholds import MIN_ACTIVE_USER_MOVIES

# Larger groups are salted into several tiles, each with its own join key.
TILE_USERS = 256

# Bands are sized so that users with this baseline similarity collide about once per user and band.
_CHANCE_SIMILARITY = 0.1


def find_similar_users(
    pairs: DataFrame,
    min_similarity: float = 0.8,
    active_from: int = MIN_ACTIVE_USER_MOVIES,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Return pairs of active users whose movie sets have a Jaccard similarity of at least ``min_similarity``.

    ``user_id`` is less than ``other_user_id``; ``n_common`` and ``similarity`` are exact. The false negative
    rate is ``miss_rate`` at the threshold, lower for more similar pairs and zero for identical sets.
    """
    return _expand_to_member_pairs(
        *_match_representatives(pairs, min_similarity, active_from, miss_rate)
    )


def find_duplicate_accounts(
    pairs: DataFrame,
    min_similarity: float = 0.8,
    active_from: int = MIN_ACTIVE_USER_MOVIES,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Return users similar to a lower-id user, with one such ``original`` and their overlap ``n_common``.

    The result has one row per user, whereas :func:`find_similar_users` returns one per pair of duplicates.
    """
    matches, members = _match_representatives(
        pairs, min_similarity, active_from, miss_rate
    )
    matches_by_user = matches.filter("leader <> other").groupBy(
        col("other").alias("user_id")
    )
    exact_duplicates = members.filter("user_id <> leader").selectExpr(
        "user_id", "leader AS original", "n_movies AS n_common"
    )
    near_duplicates = matches_by_user.agg(
        F.min("leader").alias("original"),
        min_by("n_common", "leader").alias("n_common"),
    )
    return near_duplicates.unionByName(exact_duplicates)


def _match_representatives(
    pairs: DataFrame, min_similarity: float, active_from: int, miss_rate: float
) -> tuple[DataFrame, DataFrame]:
    """Group identical sets and return the similar group pairs (``leader`` <= ``other``) and the group members."""
    if not 0 < min_similarity < 1:
        raise ValueError("min_similarity must lie between 0 and 1")
    pairs = pairs.select(*PAIR_KEY)
    members, metrics = materialize_with_metrics(
        _group_identical_sets(pairs, active_from)
    )
    representatives = members.filter("user_id = leader").select("user_id", "n_movies")
    # Repartition by user first so that each wide signature is shuffled only once.
    movie_sets = HotKeys.find(pairs, "user_id").gather(
        pairs.join(representatives, "user_id"), spread_by="movie_id"
    )

    candidates = _find_lsh_candidates(
        movie_sets, *_choose_lsh_params(metrics["n_rows"], min_similarity, miss_rate)
    )
    size_ratio = expr("least(n_movies, n_other) / greatest(n_movies, n_other)")
    filtered_candidates = materialize(candidates.filter(size_ratio >= min_similarity))
    other_pairs = pairs.withColumnRenamed("user_id", "other").join(
        filtered_candidates, "other", "left_semi"
    )
    near_matches = (
        filtered_candidates.join(pairs, "user_id")
        .join(other_pairs, ["other", "movie_id"])
        .groupBy("user_id", "other", "n_movies", "n_other")
        .agg(count("*").alias("n_common"))
        .selectExpr(
            "user_id AS leader",
            "other",
            "n_common",
            "n_common / (n_movies + n_other - n_common) similarity",
        )
        .filter(col("similarity") >= min_similarity)
    )
    exact_matches = members.filter("user_id = leader AND n_members > 1").selectExpr(
        "leader", "leader AS other", "n_movies AS n_common", "1D AS similarity"
    )
    return near_matches.unionByName(exact_matches), members


def _choose_lsh_params(
    n_users: int, min_similarity: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of bands and the number of hashes per band."""
    band_size = max(
        3, math.ceil(math.log(max(n_users, 1)) / -math.log(_CHANCE_SIMILARITY))
    )
    return (
        math.ceil(math.log(miss_rate) / math.log(1 - min_similarity**band_size)),
        band_size,
    )


def _group_identical_sets(pairs: DataFrame, active_from: int) -> DataFrame:
    """Group active users by 128-bit movie set fingerprint and return each user's ``leader`` and group size."""
    fingerprint = ["n_movies", "upper_half", "lower_half"]
    users = (
        pairs.groupBy("user_id")
        .agg(
            count("*").alias("n_movies"),
            expr("bit_xor(xxhash64('upper', movie_id)) AS upper_half"),
            expr("bit_xor(xxhash64('lower', movie_id)) AS lower_half"),
        )
        .filter(col("n_movies") >= active_from)
    )
    groups = users.groupBy(*fingerprint).agg(
        F.min("user_id").alias("leader"), count("*").alias("n_members")
    )
    return users.join(add_shuffle_boundary(groups), fingerprint).select(
        "user_id", "n_movies", "leader", "n_members"
    )


def _find_lsh_candidates(
    movie_sets: DataFrame, n_bands: int, band_size: int
) -> DataFrame:
    """Return pairs (``user_id`` < ``other``) whose signatures match in at least one band, with their set sizes."""
    bands = [
        f"xxhash64({', '.join(f'min(xxhash64({band * band_size + row}, movie_id))' for row in range(band_size))})"
        for band in range(n_bands)
    ]
    signatures = movie_sets.groupBy("user_id", "n_movies").agg(
        expr(f"array({', '.join(bands)}) AS bands")
    )
    entries = materialize(signatures).select(
        "user_id", "n_movies", explode("bands").alias("band")
    )
    shared_bands = (
        entries.groupBy("band")
        .agg(count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    entries = materialize(entries.join(add_shuffle_boundary(shared_bands), "band"))
    other_entries = entries.select(
        "band", _assign_salt(), expr("user_id AS other"), expr("n_movies AS n_other")
    )
    return (
        entries.select("*", _explode_salts())
        .join(other_entries, ["band", "tile"])
        .filter("user_id < other")
        .select("user_id", "other", "n_movies", "n_other")
        .distinct()
    )


def _expand_to_member_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each match between representatives into all pairs of their groups' members."""
    group_sizes = members.filter("user_id = leader").selectExpr(
        "leader AS other", "n_members"
    )
    other_members = members.select(
        expr("leader AS other"), _assign_salt(), expr("user_id AS other_user_id")
    )
    return (
        matches.join(group_sizes, "other")
        .join(members.select("leader", "user_id"), "leader")
        .select("*", _explode_salts())
        .join(other_members, ["other", "tile"])
        .filter("leader <> other OR user_id < other_user_id")
        .selectExpr(
            "least(user_id, other_user_id) AS user_id",
            "greatest(user_id, other_user_id) AS other_user_id",
            "n_common",
            "similarity",
        )
    )


def _assign_salt() -> Column:
    return hash_bucket(["user_id"], ceil(col("n_members") / TILE_USERS)).alias("tile")


def _explode_salts() -> Column:
    return explode_buckets(ceil(col("n_members") / TILE_USERS)).alias("tile")
