"""Select a bounded, deterministic sample of full labelled texts for training a classifier."""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    floor,
    lit,
    log2,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

_MAX_STRATA = 1000
_BUCKETS_PER_DOUBLING = 16
_MAX_BUCKETS = 64 * _BUCKETS_PER_DOUBLING


def sample_documents(
    docs: DataFrame, max_documents: int, max_bytes: int, stratum: Column | None = None
) -> DataFrame:
    """Sample distinct rows by hash, up to ``max_documents`` rows and ``max_bytes`` of ``text``.

    Texts are never truncated, and the result does not depend on row order or partitioning. Each
    ``stratum`` gets an equal share of both limits. If none of its buckets fits within that share,
    its smallest bucket is included anyway.

    Rows are bucketed by the logarithm of their hash, so the first buckets contain single rows
    regardless of table size. Only bucket sizes are collected to the driver.
    """
    row_hash = xxhash64(*docs.columns)
    stratum_hash = xxhash64(lit(0) if stratum is None else stratum)
    level = floor(_BUCKETS_PER_DOUBLING * log2(shiftrightunsigned(row_hash, 2) + 1))
    bucket_stats = (
        docs.select(stratum_hash, level, row_hash, octet_length("text"))
        .toDF("stratum", "level", "draw", "size")
        .distinct()
        .groupBy("stratum", "level")
        .agg(count("*").alias("rows"), F.sum("size").alias("size"))
        .withColumn("lot", xxhash64("stratum", "level"))
        .limit(_MAX_STRATA * _MAX_BUCKETS + 1)
        .collect()
    )
    strata = [
        list(buckets)
        for _, buckets in groupby(sorted(bucket_stats), lambda b: b.stratum)
    ]
    if len(strata) > _MAX_STRATA:
        raise ValueError(f"the rows have more than {_MAX_STRATA} different labels")

    sampled = []
    for buckets in strata:
        rows_left = max_documents // len(strata)
        bytes_left = max_bytes // len(strata)
        selected = []
        for bucket in buckets:
            if bucket.rows <= rows_left and bucket.size <= bytes_left:
                rows_left = rows_left - bucket.rows
                bytes_left = bytes_left - bucket.size
                selected.append(bucket)
        sampled += selected or [min(buckets, key=lambda b: b.size)]
    return docs.where(
        xxhash64(stratum_hash, level).isin([b.lot for b in sampled])
    ).distinct()
