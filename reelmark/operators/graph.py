"""Algorithms on the bipartite user-movie graph, where each rating is an edge."""

import itertools
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    when,
    xxhash64,
)

from reelmark.operators.ratings import (
    ENTITY_KEY,
    union_entities,
    latest_ratings,
    select_side,
    aggregate_by_entity,
    sum_columns,
    valid_ratings,
)
from reelmark.operators.skew import can_broadcast, materialize_by_user
from reelmark.sources.dataset import RATING_COLUMNS
from reelmark.storage.scratch import IterationCheckpoint, materialize
from reelmark.thresholds import MIN_ACTIVE_USER_MOVIES, POPULARITY_THRESHOLD

log = logging.getLogger(__name__)

_ID_ORDERED_STEPS = 3


def compute_k_core(
    ratings: DataFrame,
    active_from: int = MIN_ACTIVE_USER_MOVIES,
    popular_above: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Return the largest subset of latest ratings in which every user is active and every movie is popular.

    Removing a low-degree user can push a movie below its threshold and vice versa, so both are pruned until
    convergence. Each iteration rewrites only the degrees and scans the ratings for neighbors of the pruned
    nodes. The ratings are rewritten whenever a quarter of them have been pruned, so the scans shrink with
    the core. Each output row includes its user's and movie's rating counts within the core.
    """
    latest = materialize_by_user(ratings, latest_ratings)
    is_low_degree = col("n_ratings") < when(
        col("side") == "user", active_from
    ).otherwise(popular_above + 1)
    degree_checkpoint = IterationCheckpoint()
    rating_checkpoint = IterationCheckpoint()
    checkpoint_degree_sum = 0
    degrees = aggregate_by_entity(latest, count("*").alias("n_ratings"))
    while True:
        degrees, metrics = degree_checkpoint.replace_measured(
            degrees, n_thin=count_if(is_low_degree), n_left=F.sum("n_ratings")
        )
        log.info("%(n_thin)d of %(n_rows)d users and movies are thin", metrics)
        if not metrics["n_thin"]:
            break
        checkpoint_degree_sum = checkpoint_degree_sum or metrics["n_left"]
        if metrics["n_left"] <= 0.75 * checkpoint_degree_sum:
            for side in ("user", "movie"):
                latest = latest.join(
                    select_side(degrees, side), f"{side}_id", "left_semi"
                )
            latest = rating_checkpoint.replace(latest)
            checkpoint_degree_sum = metrics["n_left"]
        neighbors = _get_neighbors(
            degrees.filter(is_low_degree), metrics["n_thin"], latest
        )
        degrees = _decrement_degrees(degrees.filter(~is_low_degree), neighbors)
    return (
        latest.join(
            select_side(degrees, "user").withColumnRenamed("n_ratings", "user_ratings"),
            "user_id",
        )
        .join(
            select_side(degrees, "movie").withColumnRenamed(
                "n_ratings", "movie_ratings"
            ),
            "movie_id",
        )
        .select(*RATING_COLUMNS, "user_ratings", "movie_ratings")
    )


def _get_neighbors(entities: DataFrame, n_entities: int, edges: DataFrame) -> DataFrame:
    """Return the neighbors of the given users and movies, with one row per incident edge."""

    def get_incident_edges(side: str) -> DataFrame:
        ids = select_side(entities, side)
        return edges.join(
            broadcast(ids) if can_broadcast(n_entities, 2) else ids,
            f"{side}_id",
            "left_semi",
        )

    return union_entities(
        get_incident_edges("movie").select("user_id"),
        get_incident_edges("user").select("movie_id"),
    )


def _decrement_degrees(degrees: DataFrame, decrements: DataFrame) -> DataFrame:
    """Subtract 1 from a node's degree per row in ``decrements``, ignoring nodes that were already pruned."""
    return (
        degrees.unionByName(decrements.withColumn("n_ratings", lit(-1)))
        .groupBy(*ENTITY_KEY)
        .agg(
            *sum_columns("n_ratings"), bool_or(col("n_ratings") > 0).alias("is_counted")
        )
        .filter("is_counted")
        .drop("is_counted")
    )


def find_connected_components(ratings: DataFrame) -> DataFrame:
    """Return each connected user and movie with its component's id (the lowest movie id) and size.

    Users only serve to connect movies, so each user is first replaced by edges from their lowest
    movie id to their other movies. This produces a much smaller movie-only graph.
    """
    pairs = valid_ratings(ratings)
    users = materialize(pairs.groupBy("user_id").agg(F.min("movie_id").alias("node")))
    edges = pairs.join(users, "user_id").selectExpr("node", "movie_id AS neighbor")
    movies = pairs.select("movie_id").distinct().withColumn("node", col("movie_id"))
    members = materialize(
        _relabel_nodes(union_entities(users, movies), "node", label_components(edges))
    )
    summary = members.groupBy("node").agg(
        expr("min(if(side = 'movie', entity_id, NULL)) AS component_id"),
        expr("count_if(side = 'user') AS n_users"),
        expr("count_if(side = 'movie') AS n_movies"),
    )
    # Nearly all rows are in one component. Materializing both sides lets Spark split the skewed join key.
    return members.join(materialize(summary), "node").drop("node")


def label_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` in the (``node``, ``neighbor``) edges with its component's ``leader``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into the minimum of
    itself and its neighbors under some ordering, until no edges remain.
    """
    return contract_graph(
        edges, lambda remaining, _, step: _select_min_neighbors(remaining, step)
    )


def contract_graph(
    edges: DataFrame,
    merge: Callable[[DataFrame, int, int], DataFrame],
    final_up_to: int = 0,
) -> DataFrame:
    """Iteratively merge nodes and relabel edges, returning each connected ``node`` with its final ``leader``.

    ``merge(edges, n_edges, step)`` assigns a ``leader`` to every ``node`` in the remaining distinct edges.
    When at most ``final_up_to`` edges remain, it must assign a single leader per component.
    """
    checkpoint, mappings = IterationCheckpoint(), []
    for step in itertools.count():
        endpoints = (
            "least(node, neighbor) AS node",
            "greatest(node, neighbor) AS neighbor",
        )
        edges, metrics = checkpoint.replace_measured(
            edges.filter("node <> neighbor").selectExpr(*endpoints).distinct()
        )
        n_edges = metrics["n_rows"]
        log.info("%d links are left to merge", n_edges)
        if n_edges or not mappings:
            mappings.append(materialize(merge(edges, n_edges, step)))
        if n_edges <= final_up_to:
            break
        edges = _relabel_nodes(
            _relabel_nodes(edges, "node", mappings[-1]), "neighbor", mappings[-1]
        )
    leaders = mappings.pop()
    for mapping in reversed(mappings):
        leaders = _relabel_nodes(mapping, "leader", leaders)
    return leaders


def _select_min_neighbors(edges: DataFrame, step: int) -> DataFrame:
    node_is_first = _merge_order("node", step) < _merge_order("neighbor", step)
    candidates = edges.select(
        explode(array("node", "neighbor")).alias("node"),
        when(node_is_first, col("node")).otherwise(col("neighbor")).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        min_by("offer", _merge_order("offer", step)).alias("leader")
    )


def _merge_order(node_col: str, step: int) -> Column:
    """Return the merge sort key: the node id in the first steps, then a hash seeded by the step.

    Edges start at each user's lowest movie id, so low ids are hubs that contract most of the graph
    immediately. A random order removes a constant fraction of the nodes in any graph, so even a long
    chain takes only O(log n) steps.
    """
    return col(node_col) if step < _ID_ORDERED_STEPS else xxhash64(lit(step), node_col)


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmapped nodes unchanged."""
    mapping = leaders.select(col("node").alias(column), col("leader").alias("_new"))
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )
