import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, floor, lit

from reelmart.operators.pairs import frequent_pairs
from reelmart.sources.scratch import materialize
from tests.support import values


@pytest.mark.parametrize(
    ("min_shared", "block_size"), [(1, 4), (2, 1), (3, 4), (3, 100), (5, 3)]
)
def test_pairs_match_brute_force(spark, min_shared, block_size):
    rng = random.Random(1)
    groups = [
        rng.sample(range(-5, 45), size)
        for size in [1, 2, 3, 4] * 8 + [9, 9, 20, 30, 50]
    ]
    rows = [
        (group_id, item, len(group))
        for group_id, group in enumerate(groups)
        for item in group
    ]
    members_df = materialize(
        spark.createDataFrame(rows, "group long, item long, size long")
    )
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )

    actual = values(frequent_pairs(members_df, min_shared, block_size))

    assert actual == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )


def test_two_large_groups_are_counted_without_enumerating_their_pairs(spark):
    large_groups_df = spark.range(400_000).select(
        col("id") % 2, floor(col("id") / 2), lit(200_000)
    )
    small_group_df = spark.range(2).select(lit(2), col("id") + 10, lit(2))
    members_df = large_groups_df.union(small_group_df).toDF("group", "item", "size")

    assert values(frequent_pairs(members_df, 3)) == [(10, 11, 3)]
