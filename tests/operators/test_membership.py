import pytest

from reelmart.operators.membership import split_by_bloom_filter
from tests.support import values


@pytest.mark.parametrize("words, most_strangers", [(1, 5000), (1 << 20, 5)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_strangers
):
    df = spark.range(5000).selectExpr("nullif(id, 7) AS key", "id AS own")
    members_df = df.where("key IS NULL OR key % 10 = 0")

    candidates, non_members = map(
        values, split_by_bloom_filter(df, members_df, "key", words)
    )

    assert set(values(members_df)) <= set(candidates)
    assert len(candidates) - members_df.count() <= most_strangers
    assert sorted(row_id for _, row_id in candidates + non_members) == list(range(5000))
