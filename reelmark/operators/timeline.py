"""Time-based operators on ratings: running totals, version history and sessionization.

A window function sends all rows for a key to one task, so hot keys are handled separately: their rows
are aggregated to one per second and processed in time spans, and the per-span results are then merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    try_subtract,
    when,
)

from reelmark.functions.dates import SECONDS_PER_DAY, period_index
from reelmark.operators.ratings import (
    PAIR_KEY,
    count_and_sum,
    dated_ratings,
    mean_rating,
    sum_columns,
)
from reelmark.operators.skew import HotKeys, transform_per_key

SPAN_SECONDS = SECONDS_PER_DAY


def _span_index() -> Column:
    return period_index(col("rated_at"), SPAN_SECONDS).alias("span")


def with_prior_totals(df: DataFrame, hot_keys: HotKeys, prefix: str) -> DataFrame:
    """Add the count and mean of the ratings with the same key and a strictly earlier timestamp.

    The key is ``hot_keys.key``; the new columns are ``<prefix>_prior_ratings`` and ``<prefix>_prior_avg``.
    If there are hot keys, ``df`` is read several times and should be materialized.
    """
    non_hot_rows = df.filter(~hot_keys.matches()).withColumns(
        {"n_ratings": lit(1), "rating_sum": col("rating")}
    )
    prior_totals = _with_exclusive_running_totals(
        non_hot_rows, hot_keys.key, "rated_at"
    ).select(*df.columns, "n_before", "sum_before")
    if hot_keys:
        hot_rows = df.filter(hot_keys.matches())
        prior_totals = prior_totals.unionByName(
            hot_rows.join(
                _prior_totals_by_second(hot_rows, hot_keys.key),
                [*hot_keys.key, "rated_at"],
            )
        )
    return prior_totals.select(
        *df.columns,
        col("n_before").alias(f"{prefix}_prior_ratings"),
        mean_rating("sum_before", "n_before").alias(f"{prefix}_prior_avg"),
    )


def _with_exclusive_running_totals(
    totals: DataFrame, group_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Add the running totals ``n_before`` and ``sum_before``, excluding rows with the same ``time_col`` value."""
    window = Window.partitionBy(*group_cols).orderBy(time_col)
    cumulative_window = window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    peer_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    return totals.withColumns(
        {
            "n_before": F.sum("n_ratings").over(cumulative_window)
            - F.sum("n_ratings").over(peer_window),
            "sum_before": F.sum("rating_sum").over(cumulative_window)
            - F.sum("rating_sum").over(peer_window),
        }
    )


def _prior_totals_by_second(df: DataFrame, key: Sequence[str]) -> DataFrame:
    per_second = (
        df.groupBy(*key, "rated_at")
        .agg(*count_and_sum())
        .withColumn("span", _span_index())
    )
    per_span = per_second.groupBy(*key, "span").agg(
        *sum_columns("n_ratings", "rating_sum")
    )
    span_offsets = _with_exclusive_running_totals(per_span, key, "span").selectExpr(
        *key, "span", "n_before AS n_carried", "sum_before AS sum_carried"
    )
    return _with_exclusive_running_totals(
        per_second.join(span_offsets, [*key, "span"]), [*key, "span"], "rated_at"
    ).selectExpr(
        *key,
        "rated_at",
        "n_before + n_carried AS n_before",
        "sum_before + sum_carried AS sum_before",
    )


def build_rating_history(ratings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per user and movie, with one row per period of unchanged rating.

    Ties within a second go to the highest rating. ``valid_to`` is null for the current version.
    """
    return transform_per_key(
        dated_ratings(ratings),
        PAIR_KEY,
        lambda df: _build_history_per_group(df, PAIR_KEY),
        if_hot=_build_history_by_span,
    )


def _build_history_per_group(
    ratings: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("rated_at")
    per_second = ratings.groupBy(*group_cols, "rated_at").agg(
        F.max("rating").alias("rating")
    )
    changes = per_second.withColumn("before", lag("rating").over(window)).filter(
        "NOT rating <=> before"
    )
    return changes.select(
        *group_cols,
        row_number().over(window).alias("version_no"),
        "rating",
        col("rated_at").alias("valid_from"),
        lead("rated_at").over(window).alias("valid_to"),
    )


def _build_history_by_span(ratings: DataFrame) -> DataFrame:
    """Build and combine per-span histories, merging versions whose rating is unchanged across a span boundary."""
    versions = _build_history_per_group(
        ratings.withColumn("span", _span_index()), [*PAIR_KEY, "span"]
    )
    span_window = Window.partitionBy(*PAIR_KEY).orderBy("span")
    later_spans_window = (
        Window.partitionBy(*PAIR_KEY)
        .orderBy(desc("span"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = versions.groupBy(*PAIR_KEY, "span").agg(
        count("*").alias("n_versions"),
        min_by("rating", "valid_from").alias("opening"),
        max_by("rating", "valid_from").alias("closing"),
        F.min("valid_from").alias("first_start"),
        F.min("valid_to").alias("second_start"),
    )
    spans = spans.withColumn(
        "continues", col("opening").eqNullSafe(lag("closing").over(span_window))
    )
    span_boundaries = spans.select(
        *PAIR_KEY,
        "span",
        "continues",
        (
            F.sum(expr("n_versions - int(continues)")).over(span_window)
            - col("n_versions")
        ).alias("shift"),
        F.min(expr("if(continues, second_start, first_start)"))
        .over(later_spans_window)
        .alias("next_start"),
    )
    return (
        versions.join(span_boundaries, [*PAIR_KEY, "span"])
        .filter("version_no > 1 OR NOT continues")
        .selectExpr(
            *PAIR_KEY,
            "int(version_no + shift) AS version_no",
            "rating",
            "valid_from",
            "coalesce(valid_to, next_start) AS valid_to",
        )
    )


def aggregate_activity_slots(ratings: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate ratings by user, movie and time slot of ``gap_seconds``. A slot never spans two sessions."""
    return (
        dated_ratings(ratings)
        .groupBy(*PAIR_KEY, period_index(col("rated_at"), gap_seconds).alias("slot"))
        .agg(
            *count_and_sum(),
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
        )
    )


def merge_activity_slots(activity: DataFrame) -> DataFrame:
    """Merge batches of :func:`aggregate_activity_slots` output into one row per user, movie and slot."""
    time_bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    return activity.groupBy(*PAIR_KEY, "slot").agg(
        *sum_columns("n_ratings", "rating_sum"), *time_bounds
    )


def sessionize(activity: DataFrame, gap_seconds: int) -> DataFrame:
    """Group :func:`aggregate_activity_slots` output into sessions, split on gaps longer than ``gap_seconds``.

    The window processes one row per slot, so its size depends on the time range rather than on the
    user's rating count.
    """
    window = Window.partitionBy("user_id").orderBy("slot")
    slots = activity.groupBy("user_id", "slot").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    is_same_session = (
        try_subtract("first_at", lag("last_at").over(window)) <= gap_seconds
    )
    session_starts = slots.withColumn(
        "start", when(is_same_session, None).otherwise(col("first_at"))
    )
    slot_sessions = session_starts.select(
        "user_id", "slot", F.max("start").over(window).alias("started_at")
    )
    return (
        activity.join(slot_sessions, ["user_id", "slot"])
        .groupBy("user_id", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum("n_ratings").alias("n_ratings"),
            count_distinct("movie_id").alias("n_movies"),
            mean_rating(F.sum("rating_sum"), F.sum("n_ratings")).alias("avg_rating"),
        )
    )
