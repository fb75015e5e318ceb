import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelmart.operators.graphs import components, distances
from reelmart.operators.pagerank import pagerank
from reelmart.sources.scratch import materialize
from tests import brute_force
from tests.support import values


@pytest.fixture
def memberships(spark):
    def build_memberships(groups):
        rows = [
            (group_id, node) for group_id, group in enumerate(groups) for node in group
        ]
        return materialize(spark.createDataFrame(rows, "group long, node long"))

    return build_memberships


def test_components_handle_long_chains_in_any_id_order(memberships):
    shuffled_ids = random.Random(2).sample(range(1000, 1500), 500)
    groups = [
        *zip(range(500), range(1, 501)),
        *zip(shuffled_ids, shuffled_ids[1:]),
        range(-300, -1),
        [2**62],
    ]
    roots = brute_force.find_connected_components(groups)

    assert values(components(memberships(groups))) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_distances_match_brute_force_shortest_paths(spark, memberships):
    groups = [*zip(range(24), range(1, 25)), [24, 0, 100, 101], [200, 201]]

    distances_df = distances(memberships(groups), spark.range(1).toDF("node"))

    assert dict(values(distances_df)) == brute_force.compute_shortest_distances(
        0, groups
    )


def test_pagerank_handles_self_loops_dangling_nodes_and_cycles(spark, memberships):
    source_groups = [[1, 2], [2], [3], [5], [6], [7], [1], [0, 1, 2]]
    target_groups = [[1, 2, 3], [2], [4], [6], [5], [], [5, 2], [1, 2, 3, 4, 7, 8]]
    expected = brute_force.pagerank(range(9), zip(source_groups, target_groups))

    scores_df = pagerank(
        spark.range(9).toDF("node"),
        memberships(source_groups),
        memberships(target_groups),
    )

    assert dict(values(scores_df)) == pytest.approx(expected, rel=0.01)


def test_pagerank_does_not_expand_large_group_into_edges(spark):
    nodes_df = spark.range(100_000).toDF("node")
    single_group_df = nodes_df.withColumn("group", lit(7))

    scores_df = pagerank(nodes_df, single_group_df, single_group_df)

    assert tuple(
        scores_df.agg(F.min("score"), F.max("score")).first()
    ) == pytest.approx((1e-5, 1e-5))
