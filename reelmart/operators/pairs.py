"""Exact co-occurrence counts for frequent item pairs, without a full self-join of each group.

Two filters prune the candidates. An item in too few groups cannot be in a frequent pair. And a pair
that shares t groups still co-occurs after each item has skipped its t - 1 largest, the prefix
filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
So the largest groups generate no candidates; they are only looked up to complete the counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline_outer,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from reelmart.operators.joins import force_reshuffle, join_summary, with_group_totals

# Approximate limit on a member's matches per join key. Larger groups are split into blocks.
BLOCK_SIZE = 32


def frequent_pairs(
    members: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``first`` < ``second`` with at least ``min_support`` ``shared`` groups.

    ``members`` has distinct rows of ``group`` and ``item`` with the group's ``size``. It is scanned
    several times, so it should be materialized.
    """
    members = members.where(col("size") > 1).select("group", "item", "size")
    frequent_items = members.groupBy("item").count().where(col("count") >= min_support)
    members = join_summary(members, frequent_items, ["item"], "left_semi")
    small_groups = members.where(col("size") <= block_size)
    large_groups = force_reshuffle(members.where(col("size") > block_size), ["item"])

    largest_first = Window.partitionBy("item").orderBy(desc("size"), "group")
    skipped_groups = large_groups.withColumn(
        "place", row_number().over(largest_first)
    ).where(col("place") < min_support)
    pruned_groups = large_groups.join(
        skipped_groups, ["group", "item"], "left_anti"
    ).drop("size")
    pruned_groups = with_group_totals(
        pruned_groups, ["group"], count("*").alias("size")
    )

    candidates = _count_cooccurrences(
        small_groups.unionByName(pruned_groups), block_size
    )
    return _add_skipped_group_counts(
        candidates, skipped_groups, large_groups, min_support
    )


def _count_cooccurrences(members: DataFrame, block_size: int) -> DataFrame:
    """Count the groups that each item pair shares, using a self-join on group and block."""
    num_blocks = ceil(col("size") / block_size)
    left = members.select(
        "group",
        pmod(xxhash64("item"), num_blocks).alias("block"),
        col("item").alias("first"),
    )
    right = members.select(
        "group",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        col("item").alias("second"),
    )
    pairs = left.join(right, ["group", "block"]).where(col("first") < col("second"))
    return pairs.groupBy("first", "second").agg(count("*").alias("met"))


def _add_skipped_group_counts(
    candidates: DataFrame,
    skipped_groups: DataFrame,
    large_groups: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add shared groups that either item skipped to each pair's count; apply ``min_support``."""
    skipped_by_item = skipped_groups.groupBy("item").agg(collect_list("group"))
    for side in ("first", "second"):
        candidates = join_summary(
            candidates, skipped_by_item.toDF(side, f"{side}_skips"), [side], "left"
        )
    first_skips = coalesce("first_skips", array())
    second_only_skips = array_except(coalesce("second_skips", array()), first_skips)
    lookup_keys = concat(
        _memberships(first_skips, "second"), _memberships(second_only_skips, "first")
    )
    return (
        candidates.where(
            col("met") + size(first_skips) + size(second_only_skips) >= min_support
        )
        .select("first", "second", "met", inline_outer(lookup_keys))
        .join(large_groups, ["group", "item"], "left")
        .groupBy("first", "second")
        .agg((F.max("met") + count("size")).alias("shared"))
        .where(col("shared") >= min_support)
    )


def _memberships(groups: Column, item_col: str) -> Column:
    return transform(
        groups, lambda group: struct(group.alias("group"), col(item_col).alias("item"))
    )
