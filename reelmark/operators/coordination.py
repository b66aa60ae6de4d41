"""Detect accounts that cast the same extreme votes at the same times more often than expected by chance.

A single co-vote is not evidence, since many unrelated users rate a movie the same way on the same day. Votes
are bucketed by movie, rating and 12-hour window (the ``occasion`` column). Coordinated accounts share several
buckets, so matching them on the smallest one is sufficient. Each account's largest buckets are therefore
dropped before the self-join, without losing any pairs (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
The cost is quadratic in the accounts remaining per bucket, such as the members of a coordinated group.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from reelmark.functions.dates import period_index
from reelmark.operators.ratings import PAIR_KEY
from reelmark.storage.scratch import materialize, materialize_with_metrics
from reelmark.thresholds import MAX_RATING, MIN_RATING

# Maximum time between two matching votes for them to count as a co-vote.
CO_VOTE_WINDOW_SECONDS = 6 * 3_600

# Minimum number of co-voted movies required to link an individual pair of accounts.
MIN_CO_VOTED_MOVIES = 4

# A group of at least this size needs only two shared buckets, provided it casts most of the votes in both.
MIN_GROUP_ACCOUNTS = 10


def poisson_log_likelihood_ratio(observed: Column, expected: Column) -> Column:
    """Return the log-likelihood ratio of a Poisson count, or 0 if it does not exceed its expected value.

    Under the null hypothesis, the ratio exceeds ``s`` with probability less than exp(-s).
    """
    return when(
        observed > expected, observed * log(observed / expected) - observed + expected
    ).otherwise(0.0)


def coordinated_links(ratings: DataFrame, false_alarm_rate: float = 0.001) -> DataFrame:
    """Return edges (``user_id``, ``partner``) connecting coordinated accounts, with co-vote count ``n_together``.

    Only minimum and maximum ratings are considered, using the earliest timestamp per account, movie and
    rating. Accounts that vote in opposite directions are never linked.
    """
    extreme_ratings = ratings.filter(
        col("rating").isin(MIN_RATING, MAX_RATING) & (col("rated_at") > 0)
    )
    votes, metrics = materialize_with_metrics(
        extreme_ratings.groupBy(*PAIR_KEY, "rating").agg(
            F.min("rated_at").alias("rated_at")
        )
    )
    bucketed_votes = materialize(_assign_time_buckets(votes))
    co_votes = _count_co_votes(
        materialize(_find_candidate_pairs(bucketed_votes)), votes
    ).filter(col("n_together") >= MIN_CO_VOTED_MOVIES)
    directed_pairs = co_votes.selectExpr(
        "stack(2, user_id, partner, partner, user_id) AS (user_id, partner)",
        "n_together",
    )

    # Estimate the probability that a random vote shares a bucket with one of the account's votes.
    match_rates = bucketed_votes.groupBy("user_id").agg(
        (F.sum(col("n_voters") - 1) / 2 / metrics["n_rows"]).alias("chance")
    )
    vote_counts = votes.groupBy(col("user_id").alias("partner")).agg(
        count("*").alias("n_draws")
    )
    is_significant = poisson_log_likelihood_ratio(
        col("n_together"), col("chance") * col("n_draws")
    ) > -math.log(false_alarm_rate)
    pair_edges = (
        materialize(directed_pairs)
        .join(materialize(match_rates), "user_id")
        .join(materialize(vote_counts), "partner")
        .filter(is_significant)
    )
    group_edges = _find_account_groups(bucketed_votes).selectExpr(
        "user_id", "partner", "2L AS n_together"
    )
    return pair_edges.select(*group_edges.columns).unionByName(group_edges)


def _assign_time_buckets(votes: DataFrame) -> DataFrame:
    """Bucket votes on two offset 12-hour grids so co-votes share an ``occasion``; drop single-vote buckets."""
    slot = period_index(
        period_index(col("rated_at"), CO_VOTE_WINDOW_SECONDS) + col("grid"), 2
    )
    bucketed_votes = votes.withColumn("grid", explode(lit([0, 1]))).select(
        *PAIR_KEY,
        "rating",
        xxhash64("movie_id", "rating", "grid", slot).alias("occasion"),
    )
    shared_buckets = (
        bucketed_votes.groupBy("occasion")
        .agg(count("*").alias("n_voters"))
        .filter("n_voters > 1")
    )
    return bucketed_votes.join(materialize(shared_buckets), "occasion")


def _find_candidate_pairs(bucketed_votes: DataFrame) -> DataFrame:
    """Return candidate pairs (``user_id`` < ``partner``) using prefix filtering.

    Every pair with at least ``MIN_CO_VOTED_MOVIES`` co-votes is included: for both accounts, the smallest
    shared bucket ranks below the buckets of their other co-votes, so it passes the filter. Each window
    partition holds one account's votes in shared buckets, at most two per movie.
    """
    bucket = struct("n_voters", "occasion")
    size_window = Window.partitionBy("user_id").orderBy(desc("largest"))
    prefix_buckets = materialize(
        bucketed_votes.groupBy(*PAIR_KEY, "rating")
        .agg(F.max(bucket).alias("largest"), collect_list(bucket).alias("crowds"))
        .withColumn(
            "nearby",
            collect_list("largest").over(
                size_window.rowsBetween(
                    1 - MIN_CO_VOTED_MOVIES, MIN_CO_VOTED_MOVIES - 1
                )
            ),
        )
        .withColumn("crowd", explode("crowds"))
        .filter(
            f"size(filter(nearby, other -> other <> largest AND other > crowd)) >= {MIN_CO_VOTED_MOVIES - 1}"
        )
        .select("user_id", "crowd.occasion")
    )
    candidates = prefix_buckets.join(
        prefix_buckets.withColumnRenamed("user_id", "partner"), "occasion"
    )
    return (
        candidates.filter("user_id < partner").select("user_id", "partner").distinct()
    )


def _find_account_groups(bucketed_votes: DataFrame) -> DataFrame:
    """Find groups that cast most of the votes in two buckets; ``partner`` is each group's lowest user id."""
    vote = struct("movie_id", "rating").alias("vote")
    large_buckets = bucketed_votes.filter(col("n_voters") >= MIN_GROUP_ACCOUNTS).select(
        "user_id", struct(vote, "occasion", "n_voters")
    )
    members = materialize(
        large_buckets.toDF("user_id", "one")
        .join(large_buckets.toDF("user_id", "other"), "user_id")
        .withColumn("most", greatest("one.n_voters", "other.n_voters"))
        .filter(
            "one.vote < other.vote AND 2 * least(one.n_voters, other.n_voters) > most"
        )
        .select(
            "user_id", xxhash64("one.occasion", "other.occasion").alias("both"), "most"
        )
    )
    groups = members.groupBy("both").agg(
        F.min("user_id").alias("partner"),
        expr(
            f"count(*) >= {MIN_GROUP_ACCOUNTS} AND 2 * count(*) > max(most) AS in_bloc"
        ),
    )
    edges = members.join(materialize(groups.filter("in_bloc")), "both")
    return edges.filter("user_id <> partner").select("user_id", "partner").distinct()


def _count_co_votes(candidates: DataFrame, votes: DataFrame) -> DataFrame:
    partner_votes = votes.withColumnsRenamed(
        {"user_id": "partner", "rated_at": "partner_at"}
    )
    return (
        candidates.join(votes, "user_id")
        .join(partner_votes, ["partner", "movie_id", "rating"])
        .filter(F.abs(col("rated_at") - col("partner_at")) <= CO_VOTE_WINDOW_SECONDS)
        .groupBy("user_id", "partner")
        .agg(count("*").alias("n_together"))
    )
