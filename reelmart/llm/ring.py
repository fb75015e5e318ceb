"""Add the next document's text to each document without using an unpartitioned window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    from_json,
    get,
    inline,
    isnull,
    lead,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
)

from reelmart.llm.columns import text_or_empty, flatten_struct, temp_column_name

_MIN_ID = -(2**63)
_RANGES_PER_PARTITION = 4


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the next row's text in ``doc_id`` order, wrapping around at the end.

    A null text appears as an empty ``next_text``. Null ids sort first, and ties are broken by text.
    A single row gets its own text. An existing ``next_text`` column is overwritten, and empty input
    returns no rows.
    """
    text = text_or_empty("row.text")
    temp_col = temp_column_name()
    window = Window.partitionBy("range").orderBy("borrowed", "row.doc_id", "text")
    # Replace the struct's text with a null flag so that the sort does not carry the text twice.
    columns = (
        col("row").withField("text", isnull("row.text")).alias("row"),
        text.alias("text"),
    )
    restored_row = col("row").withField("text", when(~col("row.text"), col("text")))
    paired = (
        _partition_by_id_range(docs.select(struct("*").alias("row")))
        .select("range", "borrowed", *columns)
        .withColumn(temp_col, struct(lead("text").over(window).alias("next_text")))
        .where(~col("borrowed"))
        .select(restored_row.alias("row"), temp_col)
    )
    return flatten_struct(paired.select("row.*", temp_col), temp_col)


def _partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Assign rows to balanced id ranges, copying each range's first rows into the previous range.

    The copies are flagged as ``borrowed``. Every bound is an existing id, so no range is empty, and
    texts are shuffled only once.
    """
    key = coalesce("row.doc_id", lit(_MIN_ID))
    num_ranges = _RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fractions = expr(
        f"array({', '.join(f'{index / num_ranges}D' for index in range(num_ranges))})"
    )
    min_id, quantiles = docs.agg(
        F.min(key), percentile_approx(key, fractions, 10 * num_ranges)
    ).first()
    if min_id is None:
        # The input is empty. Without limit(0), Spark can fail to plan the ranges over a union.
        docs, min_id = docs.limit(0), _MIN_ID
    bounds = sorted({min_id, *(quantiles or ())})
    # Quantiles are computed as doubles, which rounds very large ids. Snap bounds up to actual ids.
    first_ids = docs.groupBy(_find_range_index(key, bounds)).agg(F.min(key)).collect()
    bounds = sorted(first_id for _, first_id in first_ids) or bounds

    primary = struct(col("own").alias("range"), lit(False).alias("borrowed"))
    previous_range = pmod(col("own") - 1, lit(len(bounds)))
    replica = struct(previous_range.alias("range"), lit(True).alias("borrowed"))
    is_range_start = key == _to_array_literal(bounds)[col("own")]
    targets = when(is_range_start, array(primary, replica)).otherwise(array(primary))
    return docs.withColumn("own", _find_range_index(key, bounds)).select(
        "row", inline(targets)
    )


def _find_range_index(key: Column, bounds: list[int]) -> Column:
    """Return the index of the last bound at or below ``key``, using binary search."""
    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]
    return aggregate(
        lit(steps),
        lit(0),
        lambda idx, step: when(
            get(_to_array_literal(bounds), idx + step) <= key, idx + step
        ).otherwise(idx),
    )


def _to_array_literal(bounds: list[int]) -> Column:
    return from_json(lit(str(bounds)), "array<bigint>")
