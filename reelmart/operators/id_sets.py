"""Exact id sets stored as bitmaps, with one 64-bit word per non-empty range of 64 ids.

Ids are assigned in consecutive runs, so a set takes about two bits per member before Parquet
compression. The union of two sets is the union of their rows.
"""

from collections.abc import Sequence
from functools import cached_property, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    count,
    explode,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from reelmart.operators.joins import SALT, HotKeys
from reelmart.operators.membership import single_bit
from reelmart.sources.pruning import build_id_range_filter
from reelmart.sources.schemas import ID, columns
from reelmart.sources.scratch import materialize, materialize_with_metrics

BITMAP_SCHEMA = columns(id_range=ID, bits=ID)

# Bitmaps of up to this many rows, or 128 million ids, are broadcast.
MOST_BROADCAST_RANGES = 2_000_000

_RANGE_BITS = 6


def build_bitmap(rows: DataFrame, column: str, *group: str) -> DataFrame:
    """Build a bitmap of a column's non-null values, or one bitmap per ``group``."""
    return union_bitmaps(build_singleton_bitmaps(rows, column, *group), *group)


def build_singleton_bitmaps(rows: DataFrame, column: str, *group: str) -> DataFrame:
    """Build one single-bit row per non-null value, for callers that merge the bitmaps later."""
    id_col = col(column)
    singletons = rows.where(id_col.isNotNull()).select(
        _range_index(id_col), single_bit(id_col), *group
    )
    return singletons.toDF(*BITMAP_SCHEMA.names, *group)


def union_bitmaps(bitmaps: DataFrame, *group: str) -> DataFrame:
    """Merge bitmaps with bitwise OR into one row per id range and ``group``."""
    merged = bitmaps.groupBy("id_range", *group).agg(bit_or("bits").alias("bits"))
    return merged.select(*BITMAP_SCHEMA.names, *group)


def intersect_and_subtract(
    required: Sequence[DataFrame], excluded: DataFrame
) -> DataFrame:
    """Intersect the ``required`` bitmaps and subtract ``excluded``, in a single shuffle."""
    tagged = [
        bitmap.withColumn("set", lit(i))
        for i, bitmap in enumerate([excluded, *required])
    ]
    excluded_bits, *required_bits = (
        bit_or(when(col("set") == i, col("bits")).otherwise(0))
        for i in range(len(tagged))
    )
    bits = reduce(Column.bitwiseAND, required_bits, bitwise_not(excluded_bits)).alias(
        "bits"
    )
    return (
        reduce(DataFrame.union, tagged).groupBy("id_range").agg(bits).where("bits != 0")
    )


class Membership:
    """Tests a DataFrame's ``column`` for membership in a bitmap with one row per id range.

    The DataFrame is shuffled only if the bitmap is too large to broadcast. If the bitmap has group
    columns, each row is tested against the set for its own group.
    """

    def __init__(self, bitmap: DataFrame, column: str):
        self._bitmap, self._size = materialize_with_metrics(bitmap, count("*"))
        self._column = column

    @classmethod
    def asked_by(
        cls, batch: DataFrame, column: str, bitmaps: DataFrame
    ) -> "Membership":
        """Load only the stored ranges covering a batch's ids. Cost does not grow with set size."""
        batch_bitmap = materialize(build_bitmap(batch, column))
        pruned = bitmaps.where(build_id_range_filter(batch_bitmap, "id_range")).join(
            batch_bitmap, "id_range", "left_semi"
        )
        return cls(union_bitmaps(pruned), column)

    def __bool__(self) -> bool:
        return self._size > 0

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row's id is in the set."""
        id_col = col(self._column)
        range_col = f"_range_{uuid4().int}"
        bits_col = f"_bits_{uuid4().int}"
        group = self._bitmap.columns[len(BITMAP_SCHEMA) :]
        keyed_df = rows.withColumn(range_col, _range_index(id_col))
        bitmap = self._bitmap.toDF(range_col, bits_col, *group)
        if self._size <= MOST_BROADCAST_RANGES:
            joined_df = keyed_df.join(broadcast(bitmap), [range_col, *group], "left")
        else:
            hot_keys = HotKeys.of(keyed_df, range_col)
            salted_df = hot_keys.spread(
                keyed_df, struct(*rows.columns[: len(group) + 1])
            )
            joined_df = salted_df.join(
                hot_keys.repeat(bitmap), [range_col, *group, SALT], "left"
            )
        is_member = zeroifnull(col(bits_col).bitwiseAND(single_bit(id_col))) != 0
        return joined_df.select(*rows.columns, is_member.alias(name))

    def members(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set, pruning the scan with an id range filter."""
        flag_col = f"_member_{uuid4().int}"
        return (
            self.mark(rows.where(self._nearby), flag_col).where(flag_col).drop(flag_col)
        )

    @cached_property
    def _nearby(self) -> Column:
        first_id = shiftleft("id_range", _RANGE_BITS)
        bounds = explode(array(first_id, first_id + (2**_RANGE_BITS - 1))).alias(
            self._column
        )
        return build_id_range_filter(self._bitmap.select(bounds), self._column)


def _range_index(ids: Column) -> Column:
    return shiftright(ids.cast("long"), _RANGE_BITS)
