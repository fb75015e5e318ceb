"""Compute exact vector similarity for given pairs, or between two sets block by block."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelmart.llm import vector_kernels
from reelmart.llm.tasks import with_computed_columns
from reelmart.operators.joins import join_summary, with_group_totals

_BLOCK_SIZE = 2048


def with_cosine_similarity(
    pairs: DataFrame, nodes: DataFrame, other_col: str, name: str
) -> DataFrame:
    """Add the ``vector`` of each ``node`` and its cosine similarity to the node in ``other_col``."""
    vectors = nodes.select("node", "vector")
    with_node_vector = join_summary(pairs, vectors, ["node"])
    vector_pairs = join_summary(
        with_node_vector, vectors.toDF(other_col, "other_vector"), [other_col]
    )
    pair_col = struct("vector", "other_vector")
    schema = f"{name} double"
    scored = with_computed_columns(
        vector_pairs,
        pair_col,
        schema,
        lambda batch: [vector_kernels.cosine_similarities(batch)],
    )
    return scored.drop("other_vector")


def count_neighbours(
    queries: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Sum the ``copies`` of matching same-``group`` candidates per query ``node``, as ``links``."""
    count_matches = partial(vector_kernels.count_links, threshold=threshold)
    tile_counts = _compare_blocks(
        queries, candidates, "node long, links long", count_matches
    )
    return tile_counts.groupBy("node").agg(F.sum("links").alias("links"))


def find_matched_candidates(
    queries: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``group`` and ``node`` of candidates that match any query in their group."""
    find_matches = partial(vector_kernels.linked_others, threshold=threshold)
    return _compare_blocks(
        queries, candidates, "group long, node long", find_matches
    ).distinct()


def _compare_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    schema: str,
    compare: Callable[..., Sequence],
) -> DataFrame:
    """Hash-partition both sides of each group into blocks and compare each block pair separately."""
    is_query = col("asks")
    with_block_counts = with_group_totals(
        queries.withColumn("asks", lit(True)).unionByName(
            candidates.withColumn("asks", lit(False))
        ),
        ["group"],
        ceil(count_if(is_query) / _BLOCK_SIZE).alias("lefts"),
        ceil(count_if(~is_query) / _BLOCK_SIZE).alias("rights"),
    )

    def assign_blocks(is_hashed_side: Column, num_blocks: Column) -> Column:
        hashed_block = array(pmod(xxhash64("node"), num_blocks))
        return explode(
            when(is_hashed_side, hashed_block).otherwise(
                sequence(lit(0), num_blocks - 1)
            )
        )

    tiles = (
        with_block_counts.where(least("lefts", "rights") > 0)
        .withColumn("left", assign_blocks(is_query, col("lefts")))
        .withColumn("right", assign_blocks(~is_query, col("rights")))
        .drop("lefts", "rights")
    )
    return vector_kernels.map_groups(tiles, ["group", "left", "right"], schema, compare)
