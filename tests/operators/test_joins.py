import pytest
from pyspark.sql.functions import col, count, when, xxhash64

from reelmart.operators.joins import join_summary, with_group_totals
from reelmart.sources.scratch import materialize
from tests.support import LARGE_SCALE_CONF, get_final_plan, settings, values


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return (
        spark.range(60_000, numPartitions=8)
        .select(key, xxhash64("id"))
        .toDF("key", "noise")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_summary_uses_skew_join_when_plain_join_does_not(spark, skewed, how):
    summary_df = skewed.where(col("key") % 2 == 0).groupBy("key").count()

    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" not in get_final_plan(skewed.join(summary_df, "key", how))
        assert "skew=true" in get_final_plan(
            join_summary(skewed, summary_df, ["key"], how)
        )


def test_group_totals_are_added_to_every_row(skewed):
    totals_df = with_group_totals(skewed, ["key"], count("*").alias("size"))

    assert values(totals_df.groupBy("size").count()) == [(1, 40_000), (20_000, 20_000)]


def test_group_totals_reuse_upstream_exchange(spark, skewed):
    distinct_df = materialize(skewed).distinct()

    with settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(with_group_totals(distinct_df, ["key"], count("*")))

    assert "ReusedExchange" in plan
