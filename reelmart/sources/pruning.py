"""Data skipping filters that prune files and row groups outside a batch's id ranges."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    isnotnull,
    lit,
    log2,
    percentile_approx,
    signum,
)

_MAX_RANGES = 32
# Id gaps smaller than this are too narrow to skip even one Parquet page.
MIN_RANGE_GAP = 1000
_BUCKETS_PER_DOUBLING = 16


def build_id_range_filter(
    batch_df: DataFrame, id_col: str, min_gap: int = MIN_RANGE_GAP
) -> Column:
    """Build a predicate on ``id_col`` that matches every id in the batch and supports pushdown.

    The predicate is a few ranges split at the largest gaps, so a single old id adds its own range
    instead of matching every id since. Ids are summarised in log-scale buckets by distance from
    the median, giving at most about two thousand buckets.
    """
    ids_df = batch_df.select(id_col).where(isnotnull(id_col))
    median = ids_df.agg(percentile_approx(id_col, 0.5, 100)).scalar()
    distance = col(id_col).cast("double") - median
    bucket = signum(distance) * ceil(log2(F.abs(distance) + 1) * _BUCKETS_PER_DOUBLING)
    buckets_df = (
        ids_df.withColumn("cell", bucket)
        .groupBy("cell")
        .agg(F.min(id_col), F.max(id_col))
    )
    bucket_ranges = sorted((low, high) for _, low, high in buckets_df.collect())
    if not bucket_ranges:
        return lit(False)
    gaps = sorted(
        (low - high, high, low) for (_, high), (low, _) in pairwise(bucket_ranges)
    )
    largest_gaps = gaps[1 - _MAX_RANGES :]
    split_points = [
        bound
        for width, *gap_bounds in largest_gaps
        if width > min_gap
        for bound in gap_bounds
    ]
    bounds = sorted([bucket_ranges[0][0], *split_points, bucket_ranges[-1][1]])
    ranges = zip(bounds[::2], bounds[1::2])
    conditions = (f"{id_col} >= {low}L AND {id_col} <= {high}L" for low, high in ranges)
    return expr(" OR ".join(conditions))
