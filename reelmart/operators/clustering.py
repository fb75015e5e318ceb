"""Z-order clustering, so that a filter on any one of several columns can skip most of the data."""

import json
from collections.abc import Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, get, lit

_BITS_PER_DIMENSION = 10
_CELLS_PER_DIMENSION = 1 << _BITS_PER_DIMENSION


def sort_by_z_order(
    df: DataFrame, dimensions: Sequence[str], unique_col: str
) -> DataFrame:
    """Sort rows along a Z-order curve over up to six non-null numeric columns.

    Each column is first bucketed by quantile, so that gaps and skew do not distort the curve. With
    d columns and the result split into n equal ranges, a value appears in about n^(1 - 1/d) of
    them. ``unique_col`` breaks ties, so rows with the same Z-value can be split across tasks.
    """
    probabilities = [
        cell / _CELLS_PER_DIMENSION for cell in range(1, _CELLS_PER_DIMENSION)
    ]
    quantiles = df.approxQuantile(
        list(dimensions), probabilities, 1 / (4 * _CELLS_PER_DIMENSION)
    )
    splits = [
        [-inf, *sorted(set(boundaries) or {0.0}), inf] for boundaries in quantiles
    ]
    bucket_cols = [f"_bucket_{name}" for name in dimensions]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(dimensions), outputCols=bucket_cols
    )

    z_value = lit(0)
    for axis, (bucket_col, edges) in enumerate(zip(bucket_cols, splits)):
        cells = (
            i * _CELLS_PER_DIMENSION // (len(edges) - 1) for i in range(len(edges) - 1)
        )
        axis_bits = [_spread_bits(cell, len(dimensions)) << axis for cell in cells]
        bits_by_bucket = from_json(lit(json.dumps(axis_bits)), "array<bigint>")
        z_value += get(bits_by_bucket, col(bucket_col).cast("int"))
    z_values_df = bucketizer.transform(df).select(
        *df.columns, z_value.alias("_position")
    )
    return z_values_df.orderBy("_position", unique_col).drop("_position")


def _spread_bits(cell: int, stride: int) -> int:
    """Space the bits of ``cell`` ``stride`` positions apart, to interleave with other columns."""
    return sum((cell >> bit & 1) << bit * stride for bit in range(_BITS_PER_DIMENSION))
