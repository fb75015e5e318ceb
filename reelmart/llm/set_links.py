"""Cluster sets of hashes by Jaccard similarity, avoiding all-pairs comparison within a group.

A sets table has the columns ``node``, ``size`` and ``tokens`` (the distinct hashes). Two sets match
if ``100 * intersection >= percent * union``, and every match is verified on the full sets.
"""

from collections.abc import Callable
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from reelmart.llm.classes import merge
from reelmart.llm.tasks import with_computed_columns
from reelmart.operators.joins import join_summary, with_group_totals
from reelmart.operators.membership import split_by_bloom_filter
from reelmart.sources.scratch import materialize, releasing_steps

_BITMAP_COLUMNS = [f"bits_{index}" for index in range(8)]
# Sets that share a token are joined in blocks of roughly this size.
_BLOCK_SIZE = 512


def length_bucket(size: Column, percent: int) -> Column:
    """Bucket sets by size so that matching sets fall in the same or adjacent buckets."""
    return floor(F.log(size) / log(100.5 / percent))


def passes_length_filter(size: Column, other_size: Column, percent: int) -> Column:
    """Return whether sets of these sizes can meet the Jaccard threshold."""
    return 100 * least(size, other_size).cast("long") >= percent * greatest(
        size, other_size
    ).cast("long")


def hash_sets(sets: pa.ListArray) -> list[bytes]:
    """Return a 128-bit hash of each sorted set, used to deduplicate equal sets into one node."""
    return [xxh3_128_digest(tokens) for tokens in sets.to_numpy(zero_copy_only=False)]


@releasing_steps
def full_sets(
    texts: DataFrame,
    candidates: DataFrame,
    make_sets: Callable[[pa.Array], pa.ListArray],
) -> DataFrame:
    """Recompute each candidate node's set from the text matching its ``first_id`` and ``digest``.

    Sets are about as large as their texts, so they are never stored for non-candidate nodes.
    """

    def recompute_sets(batch: pa.Array) -> list:
        sets = make_sets(batch)
        return [sets, hash_sets(sets)]

    keys = materialize(
        candidates.select("node", "digest", col("first_id").alias("doc_id"))
    )
    filtered, _ = split_by_bloom_filter(texts, keys, "doc_id")
    schema = "tokens array<long>, own_digest binary"
    return (
        with_computed_columns(
            filtered.join(keys, "doc_id"), col("text"), schema, recompute_sets
        )
        .where(col("own_digest") == col("digest"))
        .select("node", F.size("tokens").cast("long").alias("size"), "tokens")
        .dropDuplicates(["node"])
    )


@releasing_steps
def connect_stars(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each member of a bucket with the bucket's centre; return ``node`` and ``component``.

    ``members`` has ``bucket``, ``node`` and ``bucket_size``. The centre is the member with the
    largest total ``bucket_size`` across its buckets. Among edited copies this is the original,
    which matches the most other members, so one edge per member usually connects the whole cluster.
    """
    total_bucket_size = F.sum("bucket_size").over(Window.partitionBy("node"))
    scored = materialize(
        members.select("bucket", "node", total_bucket_size.alias("company"))
    )
    centre = F.max(struct("company", "node"))["node"].alias("a")
    edges = (
        with_group_totals(scored, ["bucket"], centre)
        .select("a", col("node").alias("b"))
        .where(col("a") != col("b"))
        .distinct()
    )
    singletons = sets.select("node", col("node").alias("component"))
    return merge(singletons, _verify_candidate_pairs(edges, sets, percent))


@releasing_steps
def connect_rest(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Find all remaining matches among ``sets`` and merge the components that they connect.

    The result is exact. It verifies only cross-component pairs that pass three filters: the
    prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection" (2008), and the bitmap filter of Sandes et al. (2017).
    """
    prefixes = _build_prefixes(sets.join(nodes, "node"), percent)
    edges = _verify_candidate_pairs(
        _find_cross_component_candidates(prefixes, percent), sets, percent
    )
    return merge(nodes, edges.select("components.*"))


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, salting the join on high-degree centres."""
    pairs = materialize(pairs)
    left, right = (
        sets.select("node", "tokens").toDF(side, f"{side}_tokens") for side in "ab"
    )
    num_blocks = col("blocks")
    block_counts = pairs.groupBy("a").agg(
        ceil(count("*") / _BLOCK_SIZE).alias("blocks")
    )
    salted = join_summary(pairs, block_counts, ["a"]).withColumn(
        "block", pmod(F.hash("b"), num_blocks)
    )
    block_ids = explode(sequence(lit(0), num_blocks - 1))
    centres = left.join(block_counts, "a").withColumn("block", block_ids)
    overlap = F.size(array_intersect("a_tokens", "b_tokens")).cast("long")
    size_sum = F.size("a_tokens").cast("long") + F.size("b_tokens")
    joined = salted.join(right, "b").join(centres, ["a", "block"])
    matches = joined.where(_meets_jaccard_threshold(overlap, size_sum, percent))
    return materialize(matches.select(*pairs.columns))


def _meets_jaccard_threshold(overlap: Column, size_sum: Column, percent: int) -> Column:
    return (100 + percent) * overlap >= percent * size_sum


@releasing_steps
def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Build each set's prefix: its rarest tokens, one of which any cross-component match shares.

    Tokens unique to one component sort first and are omitted. ``remaining`` counts a token and
    those after it, an upper bound on the overlap of two sets that share no earlier token.
    """
    tokens = sets.select("node", "size", "component", explode("tokens").alias("token"))
    frequencies = (
        tokens.groupBy("token")
        .agg(
            count("*").alias("holders"),
            (F.min("component") < F.max("component")).alias("open"),
        )
        .where("open")
    )
    bit = expr("shiftleft(1L, cast(token & 63 AS int))")
    word = shiftrightunsigned("token", 61)
    bitmap = (
        bit_xor(when(word == index, bit).otherwise(0)).alias(name)
        for index, name in enumerate(_BITMAP_COLUMNS)
    )
    tokens_by_frequency = sort_array(collect_list(struct("holders", "token")))["token"]
    sorted_sets = (
        join_summary(tokens, frequencies, ["token"])
        .groupBy("node", "size", "component")
        .agg(tokens_by_frequency.alias("tokens"), count("*").alias("open"), *bitmap)
    )
    prefix_length = greatest(
        lit(0), col("open") - ceil(col("size") * percent / 100) + 1
    )
    prefix = posexplode(F.slice("tokens", 1, prefix_length.cast("int"))).alias(
        "place", "token"
    )
    return (
        sorted_sets.select(
            "node", "size", "component", "open", *_BITMAP_COLUMNS, prefix
        )
        .withColumn("remaining", col("open") - col("place"))
        .drop("place")
    )


def _find_cross_component_candidates(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs ``a`` and ``b`` from different ``components`` that pass every filter.

    Each token's largest component is excluded from the probe side of the join, so its members are
    never paired with one another.
    """
    token_stats = (
        prefixes.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            ceil(F.sum("count") / _BLOCK_SIZE).alias("blocks"),
        )
    )
    entries = join_summary(prefixes, token_stats, ["token"])
    size_bucket = length_bucket(col("size"), percent)
    indexed = entries.withColumns(
        {"class": size_bucket, "block": pmod(xxhash64("node"), col("blocks"))}
    )
    probes = (
        entries.where(col("component") != col("largest"))
        .withColumn("class", explode(sequence(size_bucket - 1, size_bucket + 1)))
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    )

    def col_pair(name: str) -> tuple[Column, Column]:
        return col(f"probe.{name}"), col(f"entry.{name}")

    hamming_distance = sum(
        bit_count(x.bitwiseXOR(y)) for x, y in map(col_pair, _BITMAP_COLUMNS)
    )
    max_overlap = least(
        *col_pair("remaining"), (sum(col_pair("open")) - hamming_distance) / 2
    )
    low = least(*col_pair("component"))
    high = greatest(*col_pair("component"))
    return (
        probes.alias("probe")
        .join(indexed.alias("entry"), ["token", "class", "block"])
        .where(
            (low < high)
            & _meets_jaccard_threshold(max_overlap, sum(col_pair("size")), percent)
        )
        .select(
            least(*col_pair("node")).alias("a"),
            greatest(*col_pair("node")).alias("b"),
            struct(low.alias("a"), high.alias("b")).alias("components"),
        )
        .distinct()
    )
