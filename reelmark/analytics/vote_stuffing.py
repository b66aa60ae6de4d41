"""Detect accounts that collude to inflate or deflate movie ratings, and rank movies without them.

There is no labelled fraud data, so the model estimates a baseline rate for each fraud signal and
scores an account by how unlikely its own counts are at those rates. The signals are:

``repeats``     votes for one movie beyond what normal re-rating explains;
``hasty``       votes for another movie within the same second;
``pushes``      votes aligned with a campaign: a burst of ratings that shifts a movie's mean;
``teamed``      movies on which the account voted in coordination with another account;
``copies``      movies shared with a near-duplicate account that has a lower id;
``anonymous``   the account has no profile.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
)

from reelmark.analytics.movies import damped_mean
from reelmark.analytics.trends import find_burst_days
from reelmark.functions.dates import utc_day
from reelmark.operators.coordination import (
    coordinated_links,
    poisson_log_likelihood_ratio,
)
from reelmark.operators.graph import label_components
from reelmark.operators.ranking import number_rows, to_fixed_point
from reelmark.operators.ratings import latest_ratings, mean_rating, movie_totals
from reelmark.operators.set_similarity import find_duplicate_accounts
from reelmark.operators.skew import bounded_tasks, materialize_by_user
from reelmark.session import run_concurrently
from reelmark.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)
from reelmark.thresholds import POPULARITY_THRESHOLD

# Allow for an initial rating, one revision and one duplicate delivery.
_MAX_NORMAL_VOTES_PER_MOVIE = 3

_LOOKBACK_DAYS = 28


@dataclass(frozen=True)
class Evidence:
    """Fraud evidence derived from the ratings, backed by materialized tables.

    ``votes`` holds the latest rating per account and movie, the count and sum of all the account's
    submissions for that movie, and an ``is_push`` flag. ``copies`` maps each duplicate account to its
    ``original``, and ``teams`` links accounts that vote in coordination.
    ``n_bystanders`` is the expected number of organic raters on campaign days,
    and ``n_ratings`` is the input row count.
    """

    votes: DataFrame
    campaigns: DataFrame
    copies: DataFrame
    teams: DataFrame
    n_bystanders: float
    n_ratings: int

    @classmethod
    def of(cls, ratings: DataFrame) -> "Evidence":
        """Build the evidence from raw ratings that have not been deduplicated."""
        spark = ratings.sparkSession
        n_ratings = ratings.count()
        total_prior_ratings = expr("coalesce(sum(prior_ratings), 0)")
        get_latest_with_totals = partial(
            latest_ratings, n_submitted=count("*"), submitted_sum=F.sum("rating")
        )
        with bounded_tasks(spark, n_ratings):
            latest_votes = materialize_by_user(
                ratings, get_latest_with_totals
            ).withColumn("rated_day", utc_day(col("rated_at")))
            (campaigns, metrics), duplicate_accounts, coordinated_pairs = (
                run_concurrently(
                    spark,
                    lambda: materialize_with_metrics(
                        find_campaigns(latest_votes), n_before=total_prior_ratings
                    ),
                    lambda: materialize(find_duplicate_accounts(latest_votes)),
                    lambda: materialize_result(
                        spark, partial(coordinated_links, ratings)
                    ),
                )
            )
        is_push = expr(
            "coalesce((rating - usual_avg) / (avg_rating - usual_avg) >= 0.5, false) AS is_push"
        )
        votes = latest_votes.join(campaigns, ["movie_id", "rated_day"], "left").select(
            *latest_votes.columns, is_push
        )
        return cls(
            votes,
            campaigns,
            duplicate_accounts,
            coordinated_pairs,
            metrics["n_before"] / _LOOKBACK_DAYS,
            n_ratings,
        )


def find_campaigns(latest_votes: DataFrame, min_shift: float = 0.75) -> DataFrame:
    """Return burst days whose mean differs by at least ``min_shift`` from the movie's mean on all other days.

    A TV broadcast also causes a burst, but does not shift the mean. A movie with no ratings on other
    days is compared with the global mean. ``latest_votes`` holds one rating per user and movie.
    """
    totals = movie_totals(latest_votes).selectExpr(
        "movie_id", "n_ratings AS n_ever", "rating_sum AS sum_ever"
    )
    other_days_avg = expr(
        "try_divide(sum_ever - avg_rating * n_ratings, n_ever - n_ratings)"
    )
    return (
        find_burst_days(latest_votes, _LOOKBACK_DAYS)
        .join(totals, "movie_id")
        .withColumn(
            "usual_avg",
            coalesce(other_days_avg, latest_votes.select(avg("rating")).scalar()),
        )
        .filter(expr("abs(avg_rating - usual_avg)") >= min_shift)
        .select(
            "movie_id",
            "rated_day",
            "n_ratings",
            "avg_rating",
            "usual_avg",
            "prior_ratings",
        )
    )


def score_accounts(
    evidence: Evidence, raters: DataFrame, false_positive_rate: float = 0.001
) -> DataFrame:
    """Return every account with its signal counts, ``suspicion`` score and ``is_suspect`` flag.

    The score is a log-likelihood ratio summed over the signals: a count that follows the baseline rate
    scores above ``s`` with probability less than exp(-s).
    """
    # Weight accounts equally in each rate so that a single bot cannot skew the baseline.
    with bounded_tasks(raters.sparkSession, evidence.n_ratings):
        accounts, metrics = materialize_with_metrics(
            _count_fraud_signals(evidence, raters),
            n_votes=F.sum("n_movies"),
            repeats=expr("avg(least(repeats / n_movies, 1))"),
            hasty=expr("avg(try_divide(hasty, n_movies - 1))"),
            anonymous=avg("anonymous"),
        )
    min_rate = 1 / (1 + (metrics["n_votes"] or 0))
    per_movie_rates = {
        "repeats": metrics["repeats"],
        "hasty": metrics["hasty"],
        # Half of the organic raters on a campaign day vote in the campaign's direction by chance.
        "pushes": evidence.n_bystanders / 2 * min_rate,
        "teamed": min_rate,
        "copies": min_rate,
    }
    suspicion = poisson_log_likelihood_ratio(
        col("anonymous"), lit(metrics["anonymous"] or min_rate)
    )
    for signal, rate in per_movie_rates.items():
        suspicion += poisson_log_likelihood_ratio(
            col(signal), col("n_movies") * max(rate or 0, min_rate)
        )
    scored = accounts.withColumn("suspicion", suspicion)
    return scored.withColumn(
        "is_suspect", col("suspicion") > -math.log(false_positive_rate)
    )


def _count_fraud_signals(evidence: Evidence, raters: DataFrame) -> DataFrame:
    members = evidence.teams.select(
        explode(array("user_id", "partner")).alias("user_id"), "n_together"
    )
    return (
        evidence.votes.groupBy("user_id")
        .agg(
            count("*").alias("n_movies"),
            expr(
                f"sum(greatest(n_submitted - {_MAX_NORMAL_VOTES_PER_MOVIE}, 0)) AS repeats"
            ),
            expr("count(rated_at) - count(DISTINCT rated_at) AS hasty"),
            count_if("is_push").alias("pushes"),
        )
        .join(
            members.groupBy("user_id").agg(F.max("n_together").alias("n_together")),
            "user_id",
            "left",
        )
        .join(evidence.copies, "user_id", "left")
        .join(raters.selectExpr("user_id", "true AS has_profile"), "user_id", "left")
        .selectExpr(
            "user_id",
            "n_movies",
            "repeats",
            "hasty",
            "pushes",
            "coalesce(n_together, 0) AS teamed",
            "coalesce(n_common, 0) AS copies",
            "if(has_profile, 0, 1) AS anonymous",
        )
    )


def find_collusion_rings(evidence: Evidence) -> DataFrame:
    """Return colluding accounts with their ring's lowest user id (``ring_id``) and size (``n_accounts``).

    Accounts are linked if they vote in coordination or one duplicates the other. A single-day burst is not
    a ring, and groups that vote in opposite directions form separate rings.
    """
    edges = evidence.teams.select("user_id", "partner").union(
        evidence.copies.select("user_id", "original")
    )
    with bounded_tasks(edges.sparkSession, evidence.n_ratings):
        members = materialize(
            label_components(edges.toDF("node", "neighbor")).withColumnRenamed(
                "node", "user_id"
            )
        )
        rings = members.groupBy("leader").agg(
            F.min("user_id").alias("ring_id"), count("*").alias("n_accounts")
        )
        return materialize(members.join(materialize(rings), "leader").drop("leader"))


def rank_without_suspects(
    evidence: Evidence, accounts: DataFrame, damping: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Rank all rated movies by damped mean, counting one vote per non-suspect account.

    ``n_ratings`` and ``avg_rating`` cover all submitted ratings, and ``n_suspects`` counts the
    accounts whose votes were excluded.
    """
    with bounded_tasks(accounts.sparkSession, evidence.n_ratings):
        totals, metrics = materialize_with_metrics(
            evidence.votes.join(
                accounts.filter("is_suspect").select("user_id", "is_suspect"),
                "user_id",
                "left",
            )
            .groupBy("movie_id")
            .agg(
                F.sum("n_submitted").alias("n_ratings"),
                mean_rating(F.sum("submitted_sum"), F.sum("n_submitted")).alias(
                    "avg_rating"
                ),
                count("is_suspect").alias("n_suspects"),
                expr("count_if(is_suspect IS NULL) AS n_honest_raters"),
                expr("sum(if(is_suspect, 0, rating)) AS honest_sum"),
            ),
            overall=mean_rating(F.sum("honest_sum"), F.sum("n_honest_raters")),
        )
    scored = totals.withColumns(
        {
            "honest_avg": mean_rating("honest_sum", "n_honest_raters"),
            "score": damped_mean(
                "honest_sum", "n_honest_raters", lit(metrics["overall"]), damping
            ),
        }
    )
    return number_rows(
        scored.drop("honest_sum"), [to_fixed_point("score").desc(), "movie_id"]
    )
