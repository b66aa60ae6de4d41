"""Streaming jobs that maintain user sessions and profiles.

Late data can change earlier results, so compacted history is stored in keyed state tables. Their keys are
finer-grained than the user to avoid skew from bot accounts, and each batch looks up only the keys it affects.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, inline, sequence
from pyspark.sql.streaming import StreamingQuery

from reelmark.functions.dates import period_index
from reelmark.ingest.merges import current_ratings, merged_pairs
from reelmark.operators.ranking import top_n_per_group
from reelmark.operators.ratings import PAIR_KEY, dated_ratings, mean_rating, sum_columns
from reelmark.operators.timeline import (
    aggregate_activity_slots,
    merge_activity_slots,
    sessionize,
)
from reelmark.sources.dataset import RATING_COLUMNS
from reelmark.storage.commits import KeyedTable, CommitStore
from reelmark.storage.scratch import materialize
from reelmark.streaming.runtime import commit_each_batch, read_feed
from reelmark.thresholds import MIN_ACTIVE_USER_MOVIES

SESSIONS_SCHEMA = "user_id BIGINT, started_at BIGINT, ended_at BIGINT, n_ratings BIGINT, n_movies BIGINT, avg_rating DOUBLE"

_PROFILES_SCHEMA = (
    "user_id BIGINT, n_movies BIGINT, rating_sum BIGINT, is_active BOOLEAN, "
    "recent ARRAY<STRUCT<movie_id: BIGINT, rated_at: BIGINT>>"
)
_ACTIVITY_SCHEMA = "user_id BIGINT, movie_id BIGINT, slot BIGINT, n_ratings BIGINT, rating_sum BIGINT, first_at BIGINT, last_at BIGINT"


def start_sessions(
    spark: SparkSession,
    landing: str,
    output: str,
    gap_seconds: int = 1_800,
    once: bool = False,
) -> list[StreamingQuery]:
    """Sessionize each user's ratings, splitting on gaps over ``gap_seconds``. A late row can merge two sessions."""
    sessions_table = _sessions_table(spark, output)
    activity_table = KeyedTable(
        sessions_table.store, "activity", _ACTIVITY_SCHEMA, ("user_id", "slot")
    )

    def upsert_batch(batch_df: DataFrame, commit_dir: str) -> None:
        new_activity_df = materialize(aggregate_activity_slots(batch_df, gap_seconds))
        sessions_df = materialize(
            _flag_adjacent_sessions(
                sessions_table.lookup(new_activity_df), new_activity_df, gap_seconds
            )
        )
        affected_slots_df = sessions_df.filter("is_near").select(
            "user_id", _explode_session_slots(gap_seconds)
        )
        existing_activity_df = activity_table.lookup(
            affected_slots_df.unionByName(new_activity_df.select(*activity_table.key))
        )
        merged_df = activity_table.upsert(
            merge_activity_slots(existing_activity_df.unionByName(new_activity_df)),
            commit_dir,
        )
        sessions_table.upsert(
            sessionize(merged_df, gap_seconds).unionByName(
                sessions_df.filter("NOT is_near").drop("is_near")
            ),
            commit_dir,
        )

    return [
        commit_each_batch(
            dated_ratings(read_feed(spark, landing)),
            sessions_table.store,
            upsert_batch,
            once,
        )
    ]


def _explode_session_slots(gap_seconds: int, margin: int = 0) -> Column:
    first_slot, last_slot = (
        period_index(col(time_col), gap_seconds)
        for time_col in ("started_at", "ended_at")
    )
    return explode(sequence(first_slot - margin, last_slot + margin)).alias("slot")


def _flag_adjacent_sessions(
    sessions_df: DataFrame, new_activity_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Add ``is_near`` to flag merge candidates: sessions with new activity in the same or an adjacent slot."""
    slots_df = sessions_df.select(
        "user_id", "started_at", _explode_session_slots(gap_seconds, margin=1)
    )
    adjacent_df = slots_df.join(
        new_activity_df, ["user_id", "slot"], "left_semi"
    ).selectExpr("user_id", "started_at", "true AS is_near")
    return sessions_df.join(
        adjacent_df.distinct(), ["user_id", "started_at"], "left"
    ).fillna({"is_near": False})


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`start_sessions`, including open sessions."""
    return _sessions_table(spark, output).read()


def _sessions_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        CommitStore(spark, output), "sessions", SESSIONS_SCHEMA, ("user_id",)
    )


def start_profiles(
    spark: SparkSession,
    landing: str,
    output: str,
    n_recent: int = 10,
    active_from: int = MIN_ACTIVE_USER_MOVIES,
    once: bool = False,
) -> list[StreamingQuery]:
    """Maintain each user's movie count, mean rating and recent movies, using their latest rating per movie.

    A user-movie pair's timestamp never decreases, so recent movies can be recomputed from the previous list and the batch.
    """
    profiles_table = _profiles_table(spark, output)
    ratings_table = current_ratings(profiles_table.store)

    def upsert_batch(batch_df: DataFrame, commit_dir: str) -> None:
        changes_df = ratings_table.upsert(
            merged_pairs(ratings_table, batch_df), commit_dir
        )
        profiles_table.upsert(
            _update_profiles(
                materialize(profiles_table.lookup(changes_df)),
                changes_df,
                n_recent,
                active_from,
            ),
            commit_dir,
        )

    return [
        commit_each_batch(
            read_feed(spark, landing).select(*RATING_COLUMNS),
            profiles_table.store,
            upsert_batch,
            once,
        )
    ]


def _update_profiles(
    profiles_df: DataFrame, changes_df: DataFrame, n_recent: int, active_from: int
) -> DataFrame:
    deltas_df = changes_df.selectExpr(
        "user_id",
        "int(old_rating IS NULL) AS n_movies",
        "rating - coalesce(old_rating, 0) AS rating_sum",
    )
    combined_df = profiles_df.select(*deltas_df.columns).unionByName(deltas_df)
    totals_df = combined_df.groupBy("user_id").agg(
        *sum_columns("n_movies", "rating_sum")
    )

    candidates_df = profiles_df.select("user_id", inline("recent")).unionByName(
        changes_df.select(*PAIR_KEY, "rated_at")
    )
    deduplicated_df = candidates_df.groupBy(*PAIR_KEY).agg(
        F.max("rated_at").alias("rated_at")
    )
    ranked_df = top_n_per_group(
        deduplicated_df, ["user_id"], n_recent, [desc("rated_at"), "movie_id"]
    )
    recent_df = ranked_df.groupBy("user_id").agg(
        expr(
            "sort_array(collect_list(struct(place, struct(movie_id, rated_at) AS entry))).entry AS recent"
        )
    )
    return totals_df.join(recent_df, "user_id").withColumn(
        "is_active", col("n_movies") >= active_from
    )


def read_profiles(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`start_profiles`."""
    avg_rating = mean_rating(count="n_movies").alias("avg_rating")
    recent_movies = col("recent.movie_id").alias("recent_movies")
    return (
        _profiles_table(spark, output)
        .read()
        .select("user_id", "n_movies", avg_rating, "is_active", recent_movies)
    )


def _profiles_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        CommitStore(spark, output), "profiles", _PROFILES_SCHEMA, ("user_id",)
    )
