"""Row numbers, ranks and running aggregates for groups too large for one task.

A window function sends a whole group to a single task. These operators instead split the rows into
even range partitions, process each independently, and carry one value across each boundary.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from reelmart.operators.joins import join_summary
from reelmart.sources.scratch import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_POSITION_MASK = (1 << 33) - 1


def preceding_rows_window(group: Sequence[str], *order_by: Column | str) -> WindowSpec:
    """Return a standard window over each group's preceding rows, for groups of bounded size."""
    return (
        Window.partitionBy(*group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Number rows consecutively from ``start``, and return them with the row count.

    If ``order_by`` is unique, the numbers do not depend on the input partitioning. The sorted rows
    are checkpointed, so a task retry cannot move a row to another partition. Only one count per
    partition is collected to the driver.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    partitioned_df = checkpoint(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_position": local_index}
        )
    )
    size_by_partition = dict(partitioned_df.groupBy("_slice").count().collect())
    sizes = [
        size_by_partition.get(i, 0)
        for i in range(max(size_by_partition, default=0) + 1)
    ]
    offsets = from_json(
        lit(json.dumps(list(accumulate(sizes, initial=start)))), "array<bigint>"
    )
    numbered_df = partitioned_df.withColumn(
        output_col, get(offsets, "_slice") + col("_position")
    )
    return numbered_df.drop("_slice", "_position"), sum(sizes)


def rank_within(
    rows: DataFrame, group: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by a non-null ``value``, descending. Ties share a rank.

    The window runs over only a group's distinct values, so this suits low-cardinality values such
    as sums of whole-day fees.
    """
    window = preceding_rows_window(group, desc(value))
    rank = coalesce(F.sum("count").over(window), lit(0)) + 1
    ranks_df = (
        rows.groupBy(*group, value)
        .count()
        .select(*group, value, rank.alias(output_col))
    )
    return join_summary(rows, ranks_df, [*group, value])


def row_number_within(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1 by ``order_by``, which must be unique within the group."""
    counted_df = with_preceding_sums(rows, group, order_by, **{output_col: lit(1)})
    return counted_df.withColumn(output_col, col(output_col) + 1)


def with_preceding_sums(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column
) -> DataFrame:
    """Add the sum of each of ``values`` over the group's preceding rows; 0 for the first row."""

    def null_safe_sum(*terms: Column) -> Column:
        return sum(map(zeroifnull, terms))

    return _aggregate_preceding_rows(
        rows, group, order_by, values, F.sum, null_safe_sum
    )


def with_preceding_max(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows; null for the first row."""
    return _aggregate_preceding_rows(
        rows, group, order_by, {output_col: value}, F.max, greatest
    )


def _aggregate_preceding_rows(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate a group's preceding rows in the current and earlier partitions, then combine."""
    partitioned_df = checkpoint(
        rows.repartitionByRange(*group, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    # Only a partition's last group can continue into the next partition, so neither broadcast
    # below holds more than two rows per partition.
    last_groups_df = partitioned_df.groupBy("_slice").agg(
        F.max(struct(*group)).alias("last")
    )
    boundary_df = partitioned_df.join(
        broadcast(last_groups_df.select("last.*")), list(group), "left_semi"
    )
    carry_window = preceding_rows_window(group, "_slice")
    partial_aggs_df = boundary_df.groupBy(*group, "_slice").agg(
        *(agg_fn(value).alias(name) for name, value in values.items())
    )
    carry_aggs = struct(
        *(agg_fn(name).over(carry_window).alias(name) for name in values)
    )
    carry_df = partial_aggs_df.select(
        *group, "_slice", carry_aggs.alias("_before_slice")
    )
    local_window = preceding_rows_window([*group, "_slice"], *order_by)
    local_aggs = struct(
        *(agg_fn(values[name]).over(local_window).alias(name) for name in values)
    )
    result_cols = (
        combine_fn(col("_before_slice")[name], col("_in_slice")[name]).alias(name)
        for name in values
    )
    return (
        partitioned_df.withColumn("_in_slice", local_aggs)
        .join(broadcast(carry_df), [*group, "_slice"], "left")
        .select(*rows.columns, *result_cols)
    )
