"""Model training with blocked alternating least squares (ALS), using the same algorithm at every data size.

Pairs are partitioned once per side into user and movie :mod:`blocks`. Each half-iteration is one stage that
cogroups one side's blocks with their incoming messages; only the messages are reshuffled. A vector is sent once
to each task that needs it, so more tasks mean more shuffle data per rating. When blocks outnumber cores, a task
therefore solves several blocks sequentially from the same messages. The block count, task count and choice
of hot keys only determine where sums are computed, so they affect nothing but floating-point rounding.
"""

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count_if, isnotnull, lit, when

from reelmark.functions.arrow import list_array_to_matrix
from reelmark.operators.blocking import (
    choose_block_count,
    create_empty_placeholder,
    pack_blocks,
)
from reelmark.operators.ratings import OTHER_ID_COLUMN, PAIR_KEY, pair_totals
from reelmark.operators.skew import HotKeys, hash_bucket
from reelmark.recommender.blocks import (
    MAIL_SCHEMA,
    SOLVED_SCHEMA,
    Block,
    init_vectors,
    solve_blocks_sequentially,
    combine_partial_equations,
)
from reelmark.recommender.model import Model, ALSSettings
from reelmark.session import run_concurrently, shuffle_partitions
from reelmark.storage.scratch import (
    LARGE_ROW_WRITE_OPTIONS,
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
    scratch_path,
    temporary_tables,
)

# Target block size range, in ratings. Below the minimum, the overhead of more blocks outweighs the gain.
LARGEST_BLOCK = 9_000_000
SMALLEST_BLOCK = 60_000

# A task holds the messages for at most this many blocks, which bounds its memory use.
_BLOCKS_PER_TASK = 3

# One row of a movie's normal equations is about as large as the vectors shuffled for this many of its ratings.
_RATINGS_PER_EQUATION = 16

# Hot-movie threshold multipliers. Movies in a task share user vectors, which can raise the break-even rating count.
_BAR_FACTORS = (1, 2, 4, 8)

# Approximate number of ratings in the user sample used to estimate vector reuse.
_PROBE_RATINGS = 500_000

# Message checkpoint interval, in iterations. Bounds both the plan size and the recomputation after an executor loss.
_ROUNDS_PER_PLAN = 5


class TrainingSet:
    """Ratings aggregated per pair and materialized in blocks, reusable across any number of fits.

    Every row, including duplicates, counts as an observation and is used as is; no value may be null.
    The input is read several times, so it is materialized first unless ``is_stored`` says it already is.
    """

    def __init__(self, ratings: DataFrame, is_stored: bool = False) -> None:
        spark = ratings.sparkSession
        observations = ratings.select(*PAIR_KEY, col("rating").cast("double"))
        materialized = observations if is_stored else materialize(observations)
        n_rows = materialized.count()
        self._n_tasks = choose_block_count(
            spark, n_rows, SMALLEST_BLOCK, LARGEST_BLOCK * _BLOCKS_PER_TASK
        )
        self._n_blocks = self._n_tasks * max(
            1, math.ceil(n_rows / LARGEST_BLOCK / self._n_tasks)
        )
        hot_key_actions = partial(HotKeys.find, materialized, "user_id"), partial(
            self._hits, materialized, n_rows
        )
        self._robots, hot_movies = run_concurrently(spark, *hot_key_actions)
        pairs = _aggregate_pairs_with_hot_flags(materialized, self._robots, hot_movies)
        materialize_actions = (
            partial(materialize, self._laid_out(pairs, key), **LARGE_ROW_WRITE_OPTIONS)
            for key in PAIR_KEY
        )
        self._users, self._movies = run_concurrently(spark, *materialize_actions)

    def fit(self, settings: ALSSettings = ALSSettings()) -> Model:
        """Fit a model, solving the user vectors last. Save the result before using it more than once."""
        n_tasks = self._n_tasks

        def init_block_messages(block_id: int, packed: pa.ListScalar) -> pa.Table:
            movie_block = Block.unpacked(packed)
            outgoing = movie_block.mail(
                init_vectors(movie_block.ids, settings), settings, block_id, n_tasks
            )
            return outgoing.filter(outgoing["subject"].to_numpy() != "vectors")

        def init_task_messages(packed_blocks: pa.Table) -> pa.Table:
            outgoing = pa.concat_tables(
                map(
                    init_block_messages,
                    packed_blocks["block"].to_pylist(),
                    packed_blocks["packed"],
                )
            )
            return combine_partial_equations(outgoing, settings)

        def emit_messages(block_id: int, block: Block, vectors: pa.Table) -> pa.Table:
            return block.mail(
                list_array_to_matrix(vectors["factors"]), settings, block_id, n_tasks
            )

        def emit_messages_and_vectors(
            block_id: int, block: Block, vectors: pa.Table
        ) -> pa.Table:
            return pa.concat_tables(
                [emit_messages(block_id, block, vectors), vectors],
                promote_options="default",
            )

        # Randomly initialize the movie side so that an outlier rating inflates its user's vector, not the movie's.
        messages = self._by_task(self._movies).applyInArrow(
            init_task_messages, MAIL_SCHEMA
        )
        checkpoint = IterationCheckpoint()
        if not (self._robots or settings.implicit):
            messages = create_empty_placeholder(messages.sparkSession, MAIL_SCHEMA)
        messages = self._solve(
            self._users, messages, settings, emit_messages, MAIL_SCHEMA, is_first=True
        )
        # Checkpoint only the messages to users: users outnumber movies, so that direction carries less data.
        for iteration in range(1, settings.iterations):
            messages = self._solve(
                self._movies, messages, settings, emit_messages, MAIL_SCHEMA
            )
            if iteration % _ROUNDS_PER_PLAN == 0:
                messages = checkpoint.replace(messages)
            messages = self._solve(
                self._users, messages, settings, emit_messages, MAIL_SCHEMA
            )
        final_output = self._solve(
            self._movies,
            messages,
            settings,
            emit_messages_and_vectors,
            f"{MAIL_SCHEMA}, {SOLVED_SCHEMA}",
        )
        final_output = checkpoint.replace(final_output)
        messages_to_users = final_output.filter("block IS NOT NULL").select(
            *messages.columns
        )
        user_vectors = self._solve(
            self._users,
            messages_to_users,
            settings,
            lambda block_id, block, vectors: vectors,
            SOLVED_SCHEMA,
        )
        movie_vectors = final_output.filter("block IS NULL").selectExpr(
            "'movie' AS side", *user_vectors.columns
        )
        return Model(
            user_vectors.selectExpr("'user' AS side", "*").unionByName(movie_vectors),
            settings,
        )

    def _hits(self, ratings: DataFrame, n_rows: int) -> DataFrame:
        """Find the hot movies, which receive partial normal equations, using the threshold with the least estimated shuffle.

        The thresholds scale with the task count, so the result stays small enough to broadcast.
        """
        thresholds = [
            _RATINGS_PER_EQUATION * self._n_tasks * factor for factor in _BAR_FACTORS
        ]
        count = col("count")
        movie_counts, metrics = materialize_with_metrics(
            ratings.groupBy("movie_id").count().filter(count > thresholds[0]),
            n_movies=array(*(count_if(count > threshold) for threshold in thresholds)),
            n_ratings=array(
                *(
                    F.sum(when(count > threshold, count).otherwise(0))
                    for threshold in thresholds
                )
            ),
        )
        if metrics["n_rows"]:
            probabilities = [
                (1 - n_hot_ratings / n_rows) / self._n_tasks
                for n_hot_ratings in metrics["n_ratings"]
            ]
            n_vectors = _estimate_users_per_task(
                ratings, probabilities, one_in=math.ceil(n_rows / _PROBE_RATINGS)
            )
            costs = [
                n + _RATINGS_PER_EQUATION * n_movies
                for n, n_movies in zip(n_vectors, metrics["n_movies"])
            ]
            movie_counts = movie_counts.filter(
                count > thresholds[costs.index(min(costs))]
            )
        return movie_counts.select("movie_id")

    def _laid_out(self, pairs: DataFrame, key: str) -> DataFrame:
        """Partition pairs by ``key`` into one row per ``block``. A hot key keeps only its pairs with other hot keys."""
        partner_key = OTHER_ID_COLUMN[key]
        is_hot = col(f"has_hot_{key}")
        has_hot_partner = col(f"has_hot_{partner_key}")
        routing_cols = (
            hash_bucket([key], self._n_blocks).alias("block"),
            col(key).alias("id"),
            hash_bucket([partner_key], self._n_blocks).alias("partner_block"),
            (has_hot_partner & ~is_hot).alias("is_lent"),
        )
        is_local_pair = has_hot_partner | ~is_hot
        local_pairs = pairs.filter(is_local_pair).select(
            *routing_cols, col(partner_key).alias("partner"), "n_ratings", "rating_sum"
        )
        placeholder_cols = dict.fromkeys(["partner", "n_ratings", "rating_sum"], lit(0))
        hot_key_routes = (
            pairs.filter(~is_local_pair)
            .select(*routing_cols)
            .withColumn("partner_block", self._task_of("partner_block"))
        )
        block_rows = local_pairs.unionByName(
            hot_key_routes.distinct().withColumns(placeholder_cols)
        )
        return pack_blocks(
            block_rows, self._n_blocks, partial(Block.of, n_tasks=self._n_tasks)
        )

    def _solve(
        self,
        side: DataFrame,
        messages: DataFrame,
        settings: ALSSettings,
        output_fn: Callable,
        schema: str,
        is_first: bool = False,
    ) -> DataFrame:
        """Solve each block from its incoming messages and return the rows of ``output_fn(block_id, block, vectors)``."""

        def solve_task(packed_blocks: pa.Table, incoming: pa.Table) -> pa.Table:
            # An implicit model's Gram matrix is also sent to tasks that have no blocks.
            if not len(packed_blocks):
                return pa.table({})
            output = solve_blocks_sequentially(
                packed_blocks, incoming, settings, is_first, output_fn
            )
            return (
                combine_partial_equations(output, settings)
                if "subject" in output.column_names
                else output
            )

        # Re-alias the columns to avoid ambiguous references: the blocks recur in one plan, sharing one shuffle.
        grouped_blocks = self._by_task(
            side.selectExpr("block AS block", "packed AS packed")
        )
        return grouped_blocks.cogroup(self._by_task(messages)).applyInArrow(
            solve_task, schema
        )

    def _by_task(self, df: DataFrame) -> GroupedData:
        return (
            df.withColumn("task", self._task_of("block"))
            .repartitionById(self._n_tasks, "task")
            .groupBy("task")
        )

    def _task_of(self, block: str) -> Column:
        return col(block) % self._n_tasks


def _estimate_users_per_task(
    ratings: DataFrame, probabilities: list[float], one_in: int
) -> list[float]:
    """Estimate a task's distinct users for each probability that a rating lands in it, sampling 1 in ``one_in`` users."""
    sampled_counts = (
        ratings.filter(hash_bucket([lit("probe"), "user_id"], one_in) == 0)
        .groupBy("user_id")
        .count()
    )
    expected_users = sampled_counts.select(
        *(F.sum(1 - F.pow(1 - probability, "count")) for probability in probabilities)
    ).first()
    return [one_in * (n_users or 0) for n_users in expected_users]


def _aggregate_pairs_with_hot_flags(
    ratings: DataFrame, hot_users: HotKeys, hot_movies: DataFrame
) -> DataFrame:
    """Partially aggregate ratings per pair and add the ``has_hot_user_id`` and ``has_hot_movie_id`` flags."""
    pairs = ratings.filter(~hot_users.matches()).selectExpr(
        *PAIR_KEY, "1L AS n_ratings", "rating AS rating_sum"
    )
    if hot_users:
        # Only a hot user can have enough duplicates of one pair to make a block oversized.
        pairs = pairs.unionByName(
            materialize(pair_totals(ratings.filter(hot_users.matches())))
        )
    flagged = pairs.join(
        broadcast(hot_movies.withColumn("is_hit", lit(True))), "movie_id", "left"
    )
    return flagged.withColumns(
        {
            "has_hot_user_id": hot_users.matches(),
            "has_hot_movie_id": isnotnull("is_hit"),
        }
    )


def train(
    ratings: DataFrame,
    path: str | None = None,
    settings: ALSSettings = ALSSettings(),
    is_stored: bool = False,
) -> Model:
    """Fit a model on the ratings as given and save it to ``path``, which defaults to a scratch directory."""
    path = path or scratch_path(ratings.sparkSession, "model")
    with temporary_tables(ratings.sparkSession):
        return TrainingSet(ratings, is_stored).fit(settings).save(path)
