"""Post-processing for summaries keyed only by month, category or country.

These summaries have at most a few thousand rows regardless of rental volume, so they can be
processed in a single partition. These helpers are not meant for tables that grow with the data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_sort,
    collect_list,
    collect_set,
    explode,
    first,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
)


def global_aggregate(aggregate: Column) -> Column:
    """Compute an aggregate over the whole summary and repeat it on every row."""
    return aggregate.over(Window.partitionBy())


def position(*order_by: Column | str) -> Column:
    """Return the 1-based row number over the whole summary in the given order."""
    return row_number().over(Window.orderBy(*order_by)).cast("bigint")


def fill_grid(
    df: DataFrame, row_key: str, column_key: str, value_col: str
) -> DataFrame:
    """Densify a sparse two-way table, adding missing key combinations with a null ``value_col``."""
    grouped_df = (
        df.withColumn("axis", global_aggregate(collect_set(column_key)))
        .groupBy(row_key)
        .agg(
            first("axis").alias("axis"),
            map_from_entries(collect_list(struct(column_key, value_col))).alias(
                "values"
            ),
        )
    )
    grid_df = grouped_df.select(row_key, "values", explode("axis").alias(column_key))
    return grid_df.select(
        row_key, column_key, try_element_at("values", column_key).alias(value_col)
    )


def ordered_list(item: Column, *order_by: Column | str) -> Column:
    """Collect a small group's items into an array, sorted ascending by ``order_by``."""
    return array_sort(collect_list(struct(*order_by, item.alias("item")))).getField(
        "item"
    )
