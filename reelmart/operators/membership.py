"""Pre-filter with Bloom filters to avoid shuffling wide rows when only a few of them can match."""

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from reelmart.sources.pruning import build_id_range_filter
from reelmart.sources.scratch import materialize

_BITS_PER_KEY = 4
_BIT_INDEX_WIDTH = 6


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows whose integer ``key`` is in the batch, which must be cheap to read.

    The batch's key ranges are pushed down to the scan, and a Bloom filter drops most remaining
    non-matching rows before the join.
    """
    candidates_df, _ = split_by_bloom_filter(
        stored_df.where(build_id_range_filter(batch_df, key)), batch_df, key
    )
    return candidates_df.join(batch_df.select(key), key, "left_semi")


def split_by_bloom_filter(
    df: DataFrame, members_df: DataFrame, key: str, num_words: int = 1 << 20
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in ``members_df`` and those whose key is not.

    ``df`` is not shuffled. The members are summarised in a blocked Bloom filter, broadcast as at
    most ``num_words`` 64-bit rows regardless of member count. False positives increase beyond about
    ten members per word, but there are no false negatives. The key must have the same type on both
    sides, and null is treated as a value.
    """
    key_hash = xxhash64(key)
    word_index = (
        shiftrightunsigned(key_hash, _BITS_PER_KEY * _BIT_INDEX_WIDTH) % num_words
    )
    bit_positions = (
        shiftright(key_hash, i * _BIT_INDEX_WIDTH) for i in range(_BITS_PER_KEY)
    )
    mask = reduce(Column.bitwiseOR, map(single_bit, bit_positions))

    index_col, bits_col = (f"_filter_{uuid4().int}" for _ in range(2))
    bloom_df = members_df.groupBy(word_index.alias(index_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    probed_df = df.join(broadcast(bloom_df), word_index == col(index_col), "left")
    may_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.where(may_match).drop(index_col, bits_col), probed_df.where(
        ~may_match
    ).drop(index_col, bits_col)


def split_by_duplicate_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be duplicated or null and those with a unique key.

    Only the keys are shuffled. ``df`` is scanned more than once, so it should be cheap to read.
    """
    counts_df = df.groupBy(key).agg(count(key).alias("_rows"))
    return split_by_bloom_filter(
        df, materialize(counts_df.where("_rows != 1").select(key)), key
    )


def single_bit(place: Column) -> Column:
    """Return a 64-bit mask with only the bit at index ``place``, modulo 64, set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), place.bitwiseAND(63).cast("int")
    )
