"""Joins that handle skewed keys by salting or by letting adaptive query execution split them."""

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

SALT = "_salt"

_MAX_HOT_KEYS = 1000


def force_reshuffle(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows, forcing the next join or aggregation on ``keys`` to shuffle them.

    Spark splits a skewed join only if both sides come directly from a shuffle and the next operator
    does not require equal keys to be co-located. Exploding a one-element array of the keys leaves
    their values unchanged, but hides the existing partitioning from the planner.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    return df.select(inline(array(struct(*keys))), *non_key_cols)


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join detail rows to an aggregate with one row per join key, letting AQE split skewed keys.

    A plain join would reuse the aggregate's partitioning and send all rows of a key to one task.
    Avoiding that costs one extra shuffle of the small side.
    """
    # Spark infers this filter on the detail side too. Matching it enables shuffle exchange reuse.
    for key in on:
        summary_df = summary_df.where(col(key).isNotNull())
    return df.join(force_reshuffle(summary_df, on), list(on), how)


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, without moving a whole group to one task as a window would.

    The group columns must not be null.
    """
    return join_summary(df, df.groupBy(*group_cols).agg(*aggregates), group_cols)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table, salting each key across all partitions by a hash of ``salt_by``.

    A lookup row is replicated only for the salts that occur with its key, so this needs neither a
    list of hot keys nor adaptive query execution. The keys of ``df`` are scanned a second time.
    ``how`` may be any join type that drops unmatched lookup rows.
    """
    salt_col = f"_salt_{uuid4().int}"
    salted_df = df.withColumn(salt_col, pmod(xxhash64(salt_by), lit(_salt_count(df))))
    replicated_df = salted_df.select(*on, salt_col).distinct().join(lookup_df, list(on))
    return salted_df.join(
        force_reshuffle(replicated_df, on), [*on, salt_col], how
    ).drop(salt_col)


class HotKeys(NamedTuple):
    """Skewed values of an id column that would overload a task. Only these and nulls are salted.

    Unlike ``join_salted``, this needs no extra shuffle, only one upfront scan of the column.
    """

    column: str
    ids: list[int]
    salts: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "HotKeys":
        """Find ids with at least half a task's share of the rows, using a bounded top-k sketch."""
        top_k = min(2 * _partition_count(df), _MAX_HOT_KEYS)
        sketch = expr(f"approx_top_k({column}, {top_k}, {64 * top_k})")
        top_counts, num_rows = (
            df.where(isnotnull(column)).agg(sketch, F.count("*")).first()
        )
        hot_ids = [id_ for id_, count in top_counts if count * top_k >= num_rows]
        return cls(column, hot_ids, _salt_count(df))

    def spread(self, df: DataFrame, salt_by: Column | str) -> DataFrame:
        """Add a ``SALT`` column, hashed from ``salt_by`` for hot or null ids and 0 otherwise."""
        salt = when(
            self._is_hot() | isnull(self.column), pmod(F.hash(salt_by), lit(self.salts))
        )
        return df.withColumn(SALT, salt.otherwise(0))

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Add a ``SALT`` column to the lookup side, replicating hot-key rows once per salt."""
        max_salt = when(self._is_hot(), self.salts - 1).otherwise(0)
        return lookup_df.withColumn(SALT, explode(sequence(lit(0), max_salt)))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        salt_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Join on the salted key. ``how`` may be any join type that drops unmatched lookup rows."""
        return (
            self.spread(df, salt_by)
            .join(self.repeat(lookup_df), [self.column, SALT], how)
            .drop(SALT)
        )

    def _is_hot(self) -> Column:
        return col(self.column).isin(self.ids)


def _partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_count(df: DataFrame) -> int:
    """Return the number of salts: several per partition, since hashing assigns them unevenly."""
    return 8 * _partition_count(df)
