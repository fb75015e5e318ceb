"""Fingerprint documents using spot signatures.

Implements Theobald et al., "SpotSigs: Robust and Efficient Near Duplicate Detection in Large Web
Collections" (2008). A signature is a stop word (the anchor) followed by a chain of content words.
Stop words are evenly distributed in prose, so signatures sample the whole document, and an edit
only affects nearby signatures.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    size,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.llm import minhash
from reelmart.llm.classes import with_component_id
from reelmart.llm.columns import text_or_empty, temp_column_name
from reelmart.llm.set_links import (
    connect_rest,
    connect_stars,
    hash_sets,
    full_sets,
    length_bucket,
    passes_length_filter,
)
from reelmart.llm.tasks import with_computed_columns
from reelmart.llm.words import (
    expand_ranges,
    find_lowercase_words,
    hash_words,
    mix64,
    build_sorted_hash_sets,
)
from reelmart.operators.joins import join_salted, with_group_totals
from reelmart.operators.membership import split_by_bloom_filter
from reelmart.sources.scratch import materialize, releasing_steps

# English, French, German and Spanish articles, prepositions, conjunctions and auxiliary verbs.
STOP_WORDS = frozenset("""
    a an and are as at be by for from has have in is it of on that the this to was were with
    au dans de des du en est et la le les par pour que qui sur un une
    als auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las los no para por se su una y
    """.split())

_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+|^[^\p{L}\p{M}\p{N}]+$")
_HEX_DIGITS = 16
# Extend the prefix by 1/N of the set size so that a few chance matches do not pass the filter.
_PREFIX_SURPLUS = 5
_SAMPLES, _SAMPLE_SIZE = 16, 4


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Signature settings: a chain takes every ``distance``-th content word, up to ``chain_length``.

    Lists, code and unsupported languages have no stop words. To fingerprint them too, a word is
    treated as an anchor if none of the previous ``longest_gap`` words in its text is a stop word.
    """

    anchors: Collection[str] = STOP_WORDS
    chain_length: int = 2
    distance: int = 1
    longest_gap: int = 12

    def signatures(self, texts: pa.Array) -> pa.ListArray:
        """Return sorted, distinct signature hashes per text, truncating chains at the text's end."""
        words = find_lowercase_words(texts, _WORD_PATTERN)
        hashes = hash_words(words.distinct)[words.codes]
        is_stop_word = np.fromiter(
            map(self.anchors.__contains__, words.distinct), bool
        )[words.codes]
        positions = np.arange(len(hashes))
        text_starts = np.searchsorted(words.owners, np.arange(len(texts)))[words.owners]
        last_stop_word = np.maximum.accumulate(np.where(is_stop_word, positions, -1))
        is_fallback_anchor = last_stop_word < np.maximum(
            text_starts, positions - self.longest_gap
        )
        spots = np.flatnonzero(is_stop_word | is_fallback_anchor)

        content_hashes = np.append(hashes[~is_stop_word], np.uint64(0))
        content_text_idx = np.append(words.owners[~is_stop_word], -1)
        chain_starts = np.cumsum(~is_stop_word)[spots]
        text_idx = words.owners[spots]
        chains = hashes[spots]
        for step in range(1, self.chain_length + 1):
            word_idx = np.minimum(
                chain_starts + step * self.distance - 1, len(content_hashes) - 1
            )
            chains = mix64(chains) + content_hashes[word_idx] * (
                content_text_idx[word_idx] == text_idx
            )
        return build_sorted_hash_sets(mix64(chains), text_idx, len(texts))


def fingerprint(
    docs: DataFrame, spots: SpotSignatureConfig = SpotSignatureConfig(), **texts: str
) -> DataFrame:
    """Add a ``fingerprint`` column with all signatures of ``text`` as space-separated hex values.

    The fingerprint depends only on the text and ignores case, spacing and punctuation adjacent to
    words. Null or whitespace-only text gets an empty fingerprint. To fingerprint other columns, pass
    ``result_name="text column"``; all are computed in one pass by one Python worker. Duplicate rows
    are preserved, existing output columns are overwritten, and empty input returns no rows.
    """
    texts = texts or {"fingerprint": "text"}

    def compute_fingerprints(batch: pa.StructArray) -> list[pa.Array]:
        all_texts = pa.concat_arrays(batch.flatten()).dictionary_encode()
        sets = spots.signatures(all_texts.dictionary).to_numpy(zero_copy_only=False)
        fingerprints = pa.array(
            [
                hashes.astype(">i8").tobytes().hex(" ", _HEX_DIGITS // 2)
                for hashes in sets
            ]
        )
        return list(
            map(fingerprints.take, np.split(all_texts.indices.to_numpy(), len(texts)))
        )

    input_col = struct(
        *(text_or_empty(text_col).alias(name) for name, text_col in texts.items())
    )
    return with_computed_columns(
        docs,
        input_col,
        ", ".join(f"`{name}` string" for name in texts),
        compute_fingerprints,
    )


def signature_count(fingerprints: Column) -> Column:
    """Return the number of signatures in a fingerprint."""
    return ceil(octet_length(fingerprints) / (_HEX_DIGITS + 1))


def jaccard_similarity(left: Column, right: Column, percent: int = 0) -> Column:
    """Return the Jaccard similarity of two fingerprints. Equal fingerprints score 1, even if empty.

    Returns 0 without comparing the sets if their sizes alone put the similarity below ``percent``.
    """
    sizes = signature_count(left), signature_count(right)
    overlap = size(array_intersect(split(left, " "), split(right, " ")))
    # Equivalent to overlap / (sum(sizes) - overlap), but evaluates the intersection only once.
    jaccard = coalesce(1 / (try_divide(sum(sizes), overlap) - 1), lit(0.0))
    return (
        when(left == right, 1.0)
        .when(passes_length_filter(*sizes, percent), jaccard)
        .otherwise(0.0)
    )


def compare_fingerprints(
    docs: DataFrame,
    percent: int = 0,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
    **other_cols: str,
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare it with other text columns in the same row.

    Each ``name="text column"`` adds ``name_fingerprint`` and the Jaccard similarity ``near_name``.
    """
    text_cols = {
        f"{name}_fingerprint": text_col for name, text_col in other_cols.items()
    }
    fingerprint_col = col("fingerprint")
    similarity_cols = {
        f"near_{name}": jaccard_similarity(
            fingerprint_col, col(f"{name}_fingerprint"), percent
        )
        for name in other_cols
    }
    return fingerprint(docs, spots, fingerprint="text", **text_cols).withColumns(
        similarity_cols
    )


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Return only ``doc_id``, ``n_signatures``, ``component_id`` and ``kept`` for each input row.

    Documents match if their Jaccard similarity is at least ``percent``. ``component_id`` is the
    smallest ID in the connected component, and that document is kept. There are no false negatives:
    sets are partitioned by length, and an inverted index over adjacent partitions is pruned using
    similarity bounds. Empty fingerprints and rows with a null ID never match, and a null ID gets a
    null component. Rows with the same ID are each evaluated on their own text, and empty input
    returns no rows.
    """
    return _cluster_documents(docs, percent, spots).drop("variant")


def with_duplicate_clusters(
    docs: DataFrame,
    percent: int = 80,
    spots: SpotSignatureConfig = SpotSignatureConfig(),
) -> DataFrame:
    """Add the ``component_id`` and ``kept`` columns from ``find_near_duplicates`` to the input.

    Existing columns with these names are overwritten. Almost all kept rows avoid a shuffle.
    """
    join_key = temp_column_name()
    component_col = temp_column_name()
    duplicates = _cluster_documents(docs, percent, spots).where("NOT kept")
    components = duplicates.select(struct("doc_id", "variant"), "component_id").toDF(
        join_key, component_col
    )
    candidates, unmatched = split_by_bloom_filter(docs, duplicates, "doc_id")
    keyed = candidates.withColumn(join_key, struct("doc_id", _variant_key()))
    joined = keyed.join(components.distinct(), join_key, "left")
    output_cols = {
        "component_id": coalesce(component_col, "doc_id"),
        "kept": isnull(component_col),
    }
    combined = joined.drop(join_key).union(
        unmatched.withColumn(component_col, lit(None))
    )
    return combined.withColumns(output_cols).drop(component_col)


@releasing_steps
def _cluster_documents(
    docs: DataFrame, percent: int, spots: SpotSignatureConfig
) -> DataFrame:
    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    flagged = _flag_candidates(texts, percent, spots)
    is_eligible = col("doc_id").isNotNull() & (col("size") > 0)
    nodes = materialize(
        flagged.where(is_eligible)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), bool_or("may_link").alias("may_link"))
        .withColumn("node", monotonically_increasing_id())
    )

    sets = full_sets(texts, nodes.where("may_link"), spots.signatures)
    connected = connect_rest(
        connect_stars(_build_candidate_buckets(sets), sets, percent), sets, percent
    )
    components = with_component_id(nodes, connected).select("digest", "component_id")
    component_id = when(is_eligible, col("component_id")).otherwise(col("doc_id"))
    return (
        join_salted(flagged, components, ["digest"], "doc_id", "left")
        .withColumns({"n_signatures": col("size"), "component_id": component_id})
        .select("doc_id", "variant", "n_signatures", "component_id")
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


@releasing_steps
def _flag_candidates(
    texts: DataFrame, percent: int, spots: SpotSignatureConfig
) -> DataFrame:
    """Return each signature set's ``size``, ``digest`` and prefix filter result (``may_link``).

    A set's prefix is its smallest hashes. Matching sets share one prefix hash, plus one for each
    hash both prefixes are extended by (Wang et al., "Can We Beat the Prefix Filtering?", 2012). A set
    with too many prefix hashes absent from similarly sized sets is pruned before generating pairs.
    """

    def compute_sketches(batch: pa.Array) -> list:
        sets = spots.signatures(batch)
        sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        prefix_lengths = np.minimum(
            sizes * (100 - percent) // 100 - (-sizes // _PREFIX_SURPLUS), sizes
        )
        _, indices = expand_ranges(sets.offsets.to_numpy()[:-1], prefix_lengths)
        offsets = np.append(0, prefix_lengths.cumsum()).astype(np.int32)
        return [
            sizes,
            hash_sets(sets),
            pa.ListArray.from_arrays(offsets, sets.values.take(indices)),
        ]

    numbered = texts.select(
        "*", _variant_key(), monotonically_increasing_id().alias("serial")
    )
    schema = "size long, digest binary, prefix array<long>"
    sketches = materialize(
        with_computed_columns(numbered, col("text"), schema, compute_sketches).drop(
            "text"
        )
    )
    min_overlap = ceil(col("size") * percent / (100 * _PREFIX_SURPLUS))
    stats = sketches.withColumn("spare", size("prefix") - min_overlap).drop("prefix")
    # Matching sets are at most one length bucket apart, so they share a partition for some shift.
    for shift in (0, 1):
        partition = shiftright(length_bucket(col("size"), percent) + shift, 1)
        unshared_counts = _count_unshared_hashes(sketches, partition).toDF(
            "serial", f"unshared_{shift}"
        )
        stats = stats.join(unshared_counts, "serial", "left")
    is_candidate = least(zeroifnull("unshared_0"), zeroifnull("unshared_1")) <= col(
        "spare"
    )
    return stats.select(
        "doc_id", "variant", "size", "digest", is_candidate.alias("may_link")
    )


@releasing_steps
def _count_unshared_hashes(sketches: DataFrame, partition: Column) -> DataFrame:
    """Count the prefix hashes of each ``serial`` that are unique within its partition."""
    return (
        sketches.select(
            "serial", partition.alias("partition"), explode("prefix").alias("token")
        )
        .groupBy(xxhash64("partition", "token"))
        .agg(count("*").alias("holders"), F.min("serial").alias("serial"))
        .where("holders = 1")
        .groupBy("serial")
        .count()
    )


def _variant_key() -> Column:
    """Return a text hash that distinguishes rows with the same ID."""
    return xxhash64(text_or_empty("text")).alias("variant")


def _build_candidate_buckets(sets: DataFrame) -> DataFrame:
    """Group signature sets into candidate buckets using MinHash LSH.

    Connecting these first avoids pairing all members of a large cluster in the exact join.
    """

    def compute_bucket_keys(tokens: pa.ListArray) -> list[list[np.ndarray]]:
        minhashes = minhash.signatures(tokens, _SAMPLES * _SAMPLE_SIZE)
        keys = mix64(minhashes).reshape(-1, _SAMPLES, _SAMPLE_SIZE).sum(axis=2)
        return [list(keys.view(np.int64))]

    bucketed = with_computed_columns(
        sets, col("tokens"), "buckets array<long>", compute_bucket_keys
    )
    bucket = explode(array_distinct("buckets")).alias("bucket")
    members = materialize(bucketed.select("node", bucket))
    members_with_size = with_group_totals(
        members, ["bucket"], count("*").alias("bucket_size")
    )
    return members_with_size.where("bucket_size > 1")
