"""Recommendations from a random walk with restart, which works even for users with a single rating.

The rating graph's edges are partitioned once into user blocks. One task propagates probability mass from movies to
a block's users and back, so only movie mass is shuffled: once per movie and block rather than once per edge.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelmark.operators.blocking import choose_block_count, pack_blocks
from reelmark.operators.ranking import number_rows, to_fixed_point, top_n_per_group
from reelmark.operators.ratings import rated_pairs
from reelmark.operators.skew import hash_bucket, explode_buckets, materialize_by_user
from reelmark.recommender import walk_blocks
from reelmark.recommender.walk_blocks import MESSAGE_SCHEMA, SCORES_SCHEMA, Links
from reelmark.session import run_concurrently, shuffle_partitions
from reelmark.storage.scratch import (
    LARGE_ROW_WRITE_OPTIONS,
    materialize,
    materialize_with_metrics,
)

# Maximum number of walks batched together, so a block is read once per cohort instead of once per target user.
COHORT_SIZE = 8

# Target block size range, in edges. Below the minimum, the overhead of more blocks outweighs the gain.
LARGEST_BLOCK = 12_000_000
SMALLEST_BLOCK = 60_000

# Scores that are equal to this many decimal places are treated as ties.
_DECIMALS = 12


def recommend_by_walk(
    ratings: DataFrame,
    users: DataFrame,
    n: int = 20,
    steps: int = 9,
    restart: float = 0.15,
) -> DataFrame:
    """Return the ``n`` unrated movies on which each target user's walk is most likely to end after ``steps`` steps.

    At each step the walk returns to its source user with probability ``restart`` and otherwise follows a
    rating edge, from a user to a movie or vice versa. The graph is bipartite, so the mass that ends on a
    movie alternated between users and movies, and only one side needs to be tracked at each step.
    """
    if steps < 1 or steps % 2 == 0:
        raise ValueError(
            "steps must be an odd number, so that the walk ends on a movie"
        )
    spark = ratings.sparkSession
    pairs = materialize_by_user(ratings, rated_pairs)
    n_edges, (targets, n_targets) = run_concurrently(
        spark, pairs.count, partial(_assign_walks, pairs, users)
    )
    n_blocks = choose_block_count(spark, n_edges, SMALLEST_BLOCK, LARGEST_BLOCK)
    n_cohorts = max(1, math.ceil(n_targets / COHORT_SIZE))
    n_tasks = n_blocks * min(n_cohorts, shuffle_partitions(spark))
    user_blocks, movie_blocks = _laid_out(pairs, n_blocks)

    def process_messages(
        blocks: DataFrame,
        messages: DataFrame,
        step_fn: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        task_id = expr(f"int((cohort * {n_blocks}L + block) % {n_tasks})")
        # Re-alias the columns to avoid ambiguous references: the blocks recur in one plan, sharing one shuffle.
        replicated_blocks = blocks.selectExpr(
            "block AS block", "packed AS packed"
        ).withColumn("cohort", explode_buckets(n_cohorts))
        grouped_blocks, grouped_messages = (
            df.withColumn("task", task_id)
            .repartitionById(n_tasks, "task")
            .groupBy("task", "block", "cohort")
            for df in (replicated_blocks, messages)
        )

        def apply_step(packed_block: pa.Table, incoming: pa.Table) -> pa.Table:
            return (
                step_fn(Links.unpacked(packed_block["packed"][0]), incoming)
                if len(incoming)
                else pa.table({})
            )

        return grouped_blocks.cogroup(grouped_messages).applyInArrow(apply_step, schema)

    messages = spark.createDataFrame([], MESSAGE_SCHEMA).limit(0)
    for step in range(1, steps + 1, 2):
        source_users = targets.select(
            hash_bucket(["user_id"], n_blocks).alias("block"),
            "cohort",
            "walk",
            "user_id",
        )
        user_step_fn = partial(
            walk_blocks.across_users,
            restart=restart,
            at_home=1.0 if step == 1 else restart,
        )
        messages = process_messages(
            user_blocks,
            messages.unionByName(source_users, allowMissingColumns=True),
            user_step_fn,
            MESSAGE_SCHEMA,
        )
        if step < steps:
            messages = process_messages(
                movie_blocks,
                messages,
                partial(walk_blocks.across_movies, restart=restart),
                MESSAGE_SCHEMA,
            )

    seen = (
        pairs.join(targets, "user_id")
        .select(hash_bucket(["movie_id"], n_blocks).alias("block"), "*")
        .drop("user_id")
    )
    messages = messages.unionByName(seen, allowMissingColumns=True)
    scores = process_messages(
        movie_blocks,
        messages,
        partial(walk_blocks.best_unseen, n=n, decimals=_DECIMALS),
        SCORES_SCHEMA,
    )
    scores = scores.join(targets, ["cohort", "walk"])
    recommendations = top_n_per_group(
        scores, ["user_id"], n, [to_fixed_point("score", _DECIMALS).desc(), "movie_id"]
    )
    return recommendations.select("user_id", "place", "movie_id", "score")


def _laid_out(pairs: DataFrame, n_blocks: int) -> tuple[DataFrame, DataFrame]:
    """Build the user blocks (edges from users to movies) and movie blocks (edges from movies to user blocks)."""

    def materialize_blocks(edges: DataFrame) -> DataFrame:
        bucketed_edges = edges.withColumn("block", hash_bucket(["id"], n_blocks))
        return materialize(
            pack_blocks(bucketed_edges, n_blocks, Links.of), **LARGE_ROW_WRITE_OPTIONS
        )

    def build_reverse_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, packed in zip(batch["block"].to_pylist(), batch["packed"]):
                yield Links.unpacked(packed).seen_from_partners(block_id)

    user_edges = pairs.selectExpr(
        "user_id AS id", "movie_id AS partner", "1 AS n_links"
    )
    user_blocks = materialize_blocks(
        user_edges.withColumn("partner_block", hash_bucket(["partner"], n_blocks))
    )
    movie_edges = user_blocks.mapInArrow(
        build_reverse_edges,
        "id BIGINT, partner BIGINT, partner_block BIGINT, n_links BIGINT",
    )
    return user_blocks, materialize_blocks(movie_edges)


def _assign_walks(pairs: DataFrame, users: DataFrame) -> tuple[DataFrame, int]:
    """Assign a ``cohort`` and a ``walk`` index to each target user with an edge; return the users and their count."""
    connected_users = (
        pairs.join(users, "user_id", "left_semi").select("user_id").distinct()
    )
    numbered = number_rows(connected_users, ["user_id"], "number")
    assignment_exprs = (
        f"int((number - 1) div {COHORT_SIZE}) AS cohort",
        f"int((number - 1) % {COHORT_SIZE}) AS walk",
    )
    targets, metrics = materialize_with_metrics(
        numbered.selectExpr("user_id", *assignment_exprs)
    )
    return targets, metrics["n_rows"]
