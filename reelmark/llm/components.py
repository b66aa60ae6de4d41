"""Connected components of the duplicate graph: union-find within tasks, graph contraction across them."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelmark.functions.hashing import splitmix64_hash
from reelmark.operators.graph import contract_graph
from reelmark.operators.skew import hash_bucket
from reelmark.storage.scratch import materialize

# Target number of links per task. A task receives them in both directions.
LINKS_PER_TASK = 500_000


class UnionFind:
    """Disjoint sets over ``range(size)``; ``roots`` maps each element to the smallest member of its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of ``left[i]`` and ``right[i]`` for every ``i``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def find_connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its component's ``leader`` and ``component_id`` (the minimum ``first_id``).

    ``nodes`` is a materialized table of ``node`` and ``first_id``; ``links`` has ``node`` and ``neighbor``. The
    result is also materialized so that Spark can split skewed keys in downstream joins.
    """
    leaders = contract_graph(
        links, _contract_within_partitions, final_up_to=LINKS_PER_TASK
    )
    members = materialize(leaders.join(nodes.select("node", "first_id"), "node"))
    component_ids = materialize(
        members.groupBy("leader").agg(F.min("first_id").alias("component_id"))
    )
    return materialize(members.join(component_ids, "leader").drop("first_id"))


def _contract_within_partitions(links: DataFrame, n_links: int, step: int) -> DataFrame:
    """Hash-partition the nodes and assign each a ``leader`` using only the links in its partition.

    Leaders are chosen at random, so each step eliminates a constant fraction of the nodes. A high-degree node
    contributes at most ``LINKS_PER_TASK`` links to its task; the rest are deferred to the next step.
    """
    n_tasks = max(1, math.ceil(n_links / LINKS_PER_TASK))
    directed_links = links.unionByName(
        links.selectExpr("neighbor AS node", "node AS neighbor")
    )
    if n_tasks > 1:
        bucket = hash_bucket([lit(step), "neighbor"], LINKS_PER_TASK).alias("slot")
        directed_links = (
            directed_links.groupBy("node", bucket)
            .agg(F.min("neighbor").alias("neighbor"))
            .drop("slot")
        )

    def assign_leaders(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["node"].to_numpy(), partition["neighbor"].to_numpy()]
        )
        _, first_indices, local_ids = np.unique(
            splitmix64_hash(splitmix64_hash(endpoints) + step),
            return_index=True,
            return_inverse=True,
        )
        node_ids = endpoints[first_indices]
        union_find = UnionFind(len(first_indices))
        union_find.unite(*np.split(local_ids, 2))
        owned_ids = np.unique(local_ids[: len(partition)])
        return pa.table(
            {
                "node": node_ids[owned_ids],
                "leader": node_ids[union_find.roots[owned_ids]],
            }
        )

    bucketed_links = directed_links.withColumn(
        "task", hash_bucket([lit(step), "node"], n_tasks)
    )
    return bucketed_links.groupBy("task").applyInArrow(
        assign_leaders, "node BIGINT, leader BIGINT"
    )
