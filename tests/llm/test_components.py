"""Tests for connected components and all-pairs tiling."""

import itertools
import random
from collections import Counter

import pytest

from reelmark.llm import components
from reelmark.llm.tiles import assign_shards, replicate_to_tiles
from tests.llm.corpora import reachable
from tests.tables import create_dataframe


@pytest.mark.parametrize(
    "links_per_task", [10_000, 20], ids=["one step", "several steps"]
)
def test_labels_chains_stars_and_pairs_with_min_id(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain = list(itertools.pairwise(random.Random(1).sample(range(300), 300)))
    edges = [
        *chain,
        *((-1, leaf) for leaf in range(400, 500)),
        (2**63 - 1, -(2**63)),
        (600, 601),
        (601, 600),
    ]
    nodes = {node for edge in edges for node in edge}
    result_df = components.find_connected_components(
        create_dataframe(
            spark,
            "node BIGINT, first_id BIGINT",
            [(node, ~node) for node in [*nodes, 700]],
        ),
        create_dataframe(spark, "node BIGINT, neighbor BIGINT", [*edges, (700, 700)]),
    )
    expected = [
        (node, ~max(members)) for node, members in reachable(nodes, edges).items()
    ]
    assert sorted(result_df.select("node", "component_id").collect()) == sorted(
        expected
    )


def test_tiles_cover_each_pair_in_group_once_with_bounded_size(spark):
    df = spark.range(130).selectExpr("id", "id < 120 AS is_crowded")
    tiles = (
        replicate_to_tiles(assign_shards(df, ["is_crowded"], "id", 20))
        .toPandas()
        .groupby(["is_crowded", "host", "guest"])
    )
    pair_counts = Counter(
        frozenset((left.id, right.id))
        for (_, host_shard, guest_shard), tile in tiles
        for left, right in itertools.combinations(tile.itertuples(), 2)
        if host_shard == guest_shard or left.shard != right.shard
    )
    assert len(pair_counts) == 120 * 119 // 2 + 10 * 9 // 2 and set(
        pair_counts.values()
    ) == {1}
    assert tiles.size().max() < 60
