"""Find near-duplicate documents using one-permutation MinHash over word shingles.

Each shingle is hashed once and assigned to one signature bin (Li et al., "One Permutation
Hashing", 2012). Empty bins are densified as in Shrivastava, "Optimal Densification for Fast and
Accurate Minwise Hashing" (2017). Documents that match on a full band share an LSH bucket, and each
is compared only with the bucket's centre, forming a star graph. Buckets that still span multiple
connected components are resolved with an exact join, so no match within a bucket is missed.
"""

from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    first,
    isnotnull,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from reelmart.llm.classes import with_component_id
from reelmart.llm.columns import text_or_empty, temp_column_name
from reelmart.llm.set_links import connect_rest, connect_stars, hash_sets, full_sets
from reelmart.llm.tasks import with_computed_columns
from reelmart.llm.words import (
    expand_ranges,
    hash_words,
    mix64,
    build_sorted_hash_sets,
    split_at_spaces,
)
from reelmart.operators.joins import join_salted, join_summary
from reelmart.operators.membership import split_by_bloom_filter
from reelmart.sources.scratch import materialize, releasing_steps

BINS_PER_BAND = 6
# LSH false negative rate for a pair exactly at the threshold. It drops quickly above the threshold.
MISS_PROBABILITY = 1e-6

# Number of texts per signature batch. Bounds memory usage when texts are short.
_TEXT_BATCH_SIZE = 4096


@releasing_steps
def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A document's shingle set holds
    its distinct sequences of ``width`` words, or the whole text if it is shorter. Documents are
    linked if their Jaccard similarity is at least ``percent``. ``component_id`` is the smallest ID
    in the connected component, and the document with that ID is marked ``kept``.

    Texts that are null or have no words are never linked. Neither are rows with a null ID, which
    are kept with a null component. Rows with the same ID are each evaluated on their own text.
    Empty input returns no rows.
    """
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    num_bands = compute_band_count(percent)

    def compute_sketches(batch: pa.Array) -> list:
        sets = shingle_sets(batch, width)
        return [
            pc.list_value_length(sets).to_numpy(),
            hash_sets(sets),
            _compute_lsh_buckets(sets, num_bands),
        ]

    schema = "n_shingles long, digest binary, buckets array<long>"
    sketches_df = materialize(
        with_computed_columns(texts, col("text"), schema, compute_sketches).drop("text")
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    nodes_df = materialize(
        sketches_df.where(is_eligible)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), first("buckets").alias("buckets"))
        .withColumn("node", monotonically_increasing_id())
    )

    members_df = _find_shared_buckets(nodes_df)
    candidates_df = nodes_df.join(members_df, "node", "left_semi")
    sets_df = full_sets(texts, candidates_df, partial(shingle_sets, width=width))
    components_df = connect_stars(members_df, sets_df, percent)
    components_df = connect_rest(
        components_df,
        sets_df.join(_find_unresolved_nodes(members_df, components_df), "node"),
        percent,
    )

    component_ids_df = with_component_id(nodes_df, components_df).select(
        "digest", "component_id"
    )
    component_id = when(is_eligible, col("component_id")).otherwise(col("doc_id"))
    return (
        join_salted(sketches_df, component_ids_df, ["digest"], "doc_id", "left")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Return the documents that ``near_duplicates`` keeps, with all their columns.

    Rows sharing a kept ID are deduplicated, with the text hash as tiebreaker. Rows with a null ID
    are retained. Dropped and duplicate IDs are computed on a narrow projection, and documents ruled
    out by a Bloom filter of those IDs skip the shuffle.
    """
    duplicate_ids_df = materialize(
        near_duplicates(docs, percent, width)
        .where(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(count("*").alias("rows"), bool_or("kept").alias("kept"))
        .where("rows > 1 OR NOT kept")
    )
    candidates_df, unaffected_df = split_by_bloom_filter(
        docs, duplicate_ids_df, "doc_id"
    )
    row_col = temp_column_name()
    deduplicated_df = (
        candidates_df.where(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(min_by(struct("*"), xxhash64(text_or_empty("text"))).alias(row_col))
        .join(duplicate_ids_df.where("NOT kept"), "doc_id", "left_anti")
        .select(f"{row_col}.*")
    )
    return unaffected_df.union(deduplicated_df).union(
        candidates_df.where(isnull("doc_id"))
    )


def compute_band_count(percent: int) -> int:
    """Return the LSH band count that keeps the false negative rate within ``MISS_PROBABILITY``."""
    if not 50 <= percent <= 100:
        raise ValueError("percent must be between 50 and 100")
    collision_prob = (percent / 100) ** BINS_PER_BAND
    return (
        1
        if collision_prob == 1
        else ceil(log(MISS_PROBABILITY) / log(1 - collision_prob))
    )


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = split_at_spaces(pc.ascii_lower(texts))
    hashes = np.append(
        hash_words(words.distinct)[words.codes], np.zeros(width, np.uint64)
    )
    word_counts = np.bincount(words.owners, minlength=len(texts))
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_idx, starts = expand_ranges(
        np.cumsum(word_counts) - word_counts, shingle_counts
    )
    shingles = np.zeros(len(starts), np.uint64)
    text_lengths = word_counts[text_idx]
    for offset in range(width):
        shingles = mix64(shingles + hashes[starts + offset] * (offset < text_lengths))
    return build_sorted_hash_sets(shingles, text_idx, len(texts))


def signatures(sets: pa.ListArray, num_bins: int) -> np.ndarray:
    """Compute each set's minimum hash per bin, densifying empty bins. Empty sets stay empty.

    An empty bin copies the first occupied bin in its own random probe sequence. The sequence is the
    same for all sets, so each bin's collision probability equals the sets' Jaccard similarity.
    """
    hashes = sets.flatten().to_numpy().view(np.uint64)
    sizes = pc.list_value_length(sets).to_numpy()
    flat_idx = np.repeat(np.arange(len(sets)) * num_bins, sizes) + (
        hashes % num_bins
    ).astype(np.int64)
    min_hashes = np.full(len(sets) * num_bins, np.iinfo(np.uint64).max)
    np.minimum.at(min_hashes, flat_idx, hashes)
    is_occupied = np.bincount(flat_idx, minlength=len(min_hashes)) > 0

    empty_idx = np.flatnonzero(~is_occupied & np.repeat(sizes > 0, num_bins))
    bin_idx = empty_idx % num_bins
    probe_state = np.arange(num_bins, dtype=np.uint64)
    while len(empty_idx):
        probe_state = mix64(probe_state + np.uint64(1))
        probe_idx = (
            empty_idx - bin_idx + (probe_state % num_bins).astype(np.int64)[bin_idx]
        )
        found = is_occupied[probe_idx]
        min_hashes[empty_idx[found]] = min_hashes[probe_idx[found]]
        empty_idx = empty_idx[~found]
        bin_idx = bin_idx[~found]
    return min_hashes.reshape(len(sets), num_bins)


def _compute_lsh_buckets(sets: pa.ListArray, num_bands: int) -> list[np.ndarray]:
    buckets = []
    for start in range(0, len(sets), _TEXT_BATCH_SIZE):
        batch_signatures = signatures(
            sets[start : start + _TEXT_BATCH_SIZE], num_bands * BINS_PER_BAND
        )
        keys = mix64(np.arange(num_bands, dtype=np.uint64))
        for values in np.hsplit(batch_signatures, BINS_PER_BAND):
            keys = mix64(keys + values)
        buckets.extend(keys.view(np.int64))
    return buckets


def _find_shared_buckets(nodes_df: DataFrame) -> DataFrame:
    members_df = nodes_df.select("node", explode("buckets").alias("bucket"))
    sizes_df = members_df.groupBy("bucket").agg(count("*").alias("bucket_size"))
    return materialize(
        join_summary(members_df, sizes_df.where(col("bucket_size") > 1), ["bucket"])
    )


def _find_unresolved_nodes(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return the nodes in buckets containing a pair that is not yet connected or compared."""
    labelled_df = members_df.where(col("bucket_size") > 2).join(components_df, "node")
    unresolved_buckets_df = (
        labelled_df.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("divided"))
        .where("divided")
    )
    return (
        join_summary(labelled_df, unresolved_buckets_df, ["bucket"])
        .select("node")
        .distinct()
    )
