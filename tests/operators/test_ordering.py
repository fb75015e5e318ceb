"""Tests that the slice-based ordering operators match window functions over whole groups."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    rank,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from reelmart.operators.ordering import (
    with_preceding_max,
    number_rows,
    row_number_within,
    rank_within,
)
from tests.support import LARGE_SCALE_CONF, settings, values


@pytest.fixture
def skewed(spark):
    """Yield rows with sparse positive and negative ids, half in one group spanning several slices."""
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(3000).select(
            xxhash64("id").alias("id"),
            when(col("id") % 2 == 0, 50).otherwise(col("id") % 101).alias("group"),
            (F.hash("id") % 40).alias("value"),
        )


@pytest.mark.parametrize("partitions", [1, 7])
def test_number_rows_follows_sort_order_regardless_of_partitioning(skewed, partitions):
    numbered_df, row_count = number_rows(
        skewed.repartition(partitions), ["group", "id"], "n", 2**40
    )

    expected = enumerate(values(skewed, "group", "id"), 2**40)
    assert row_count == 3000
    assert values(numbered_df, "group", "id", "n") == [(*row, n) for n, row in expected]


def test_number_rows_handles_empty_input(skewed):
    numbered_df, row_count = number_rows(skewed.where("value > 99"), ["id"], "n")

    assert (numbered_df.collect(), row_count) == ([], 0)


def test_rank_within_matches_window_rank_with_ties_and_gaps(skewed):
    expected_rank = rank().over(Window.partitionBy("group").orderBy(desc("value")))

    ranked_df = rank_within(skewed, ["group"], "value", "rank")

    assert values(ranked_df, "id", "rank") == values(skewed.select("id", expected_rank))


def test_row_number_within_matches_window_across_slices(skewed):
    order_by = [desc("value"), "id"]
    expected_row_number = row_number().over(
        Window.partitionBy("group").orderBy(*order_by)
    )

    numbered_df = row_number_within(skewed, ["group"], order_by, "position")

    assert values(numbered_df, "id", "position") == values(
        skewed.select("id", expected_row_number)
    )


def test_preceding_max_matches_window_and_splits_skewed_group_across_partitions(skewed):
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    result_df = with_preceding_max(skewed, ["group"], ["id"], F.hash("id"), "best")

    assert values(result_df, "id", "best") == values(
        skewed.select("id", F.max(F.hash("id")).over(preceding_window))
    )
    hot_key_rows = (
        result_df.where("group = 50").select(spark_partition_id(), "best").collect()
    )
    assert len({partition_id for partition_id, _ in hot_key_rows}) > 1
