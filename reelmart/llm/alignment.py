"""Align the output of two tokenizers and count token ID co-occurrences across a corpus.

Use this to distil one model into another with a different vocabulary, or to transfer token labels
between them. Tokenizer A is a byte-level BPE, and B is a SentencePiece model. Token boundaries that
both share, as byte offsets, split a text into *groups*. A *link* pairs an occurrence of an A token
with an occurrence of a B token in the same group.
"""

from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from reelmart.llm.columns import text_or_empty, flatten_struct, temp_column_name
from reelmart.llm.tasks import map_batches, with_computed_columns
from reelmart.llm.token_pairing import TokenizerPair, TokenizedBatch, Vocabulary, links
from reelmart.llm.worker_memory import kept_while_used
from reelmart.sources.scratch import materialize, releasing_steps

_ALIGNMENT_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, n_groups long, groups string, "
    "links struct<a: array<int>, b: array<int>, uses: array<long>>"
)
# Each byte of text needs a few hundred bytes of intermediate arrays.
_SLICE_SIZE = 1 << 19
# A task aggregates its buffer at this many pairs, and flushes it if at least half as many remain.
_HELD_PAIRS = 4 << 20
_ID_BITS = 32


def align(
    docs: DataFrame, byte_tokenizer_path: str, piece_model_path: str, text: str = "text"
) -> DataFrame:
    """Add both tokenizations of each full text, prefixed with a space, and their alignment.

    ``a_ids`` and ``b_ids`` contain no special tokens; those strings are encoded as plain text.
    ``groups`` lists the IDs of the ``n_groups`` groups, formatted as ``a1,a2|b1;a3|b2,b3``.
    ``links`` has three parallel arrays: the IDs ``a`` and ``b`` of each distinct linked pair, in
    order, and its occurrence count, ``uses``.

    A text has no tokens, groups or links if it is null or empty, or if either tokenizer's bytes do
    not reconstruct it. No shuffle is needed. Rows are aligned independently, including duplicates.
    Existing columns with these names are overwritten, and empty input returns no rows.
    """
    tokenizer_files = docs.sparkSession.sparkContext.broadcast(
        (
            Path(byte_tokenizer_path).read_text("utf-8"),
            Path(piece_model_path).read_bytes(),
        )
    )

    def align_batch(texts: pa.Array) -> list:
        tokenizers, labels = _load_tokenizers(*tokenizer_files.value)
        a, b = tokenizers.pair(texts)
        row_indices, *link_fields = links(a, b)
        count = len(texts)
        link_arrays = [
            _to_list_array(values, row_indices, count) for values in link_fields
        ]
        return [
            _to_list_array(a.ids, a.owners, count),
            _to_list_array(b.ids, b.owners, count),
            np.bincount(a.owners[_is_run_end(a.groups)], minlength=count),
            _format_alignment(a, b, labels, count),
            pa.StructArray.from_arrays(link_arrays, ["a", "b", "uses"]),
        ]

    return with_computed_columns(
        docs, text_or_empty(text), _ALIGNMENT_SCHEMA, align_batch, _SLICE_SIZE
    )


def count_aligned_pairs(aligned: DataFrame) -> DataFrame:
    """Count the rows containing each linked pair of IDs ``a`` and ``b``, as ``documents``.

    ``is_best`` flags the pair with the highest document frequency for each ``a``, including ties.
    """
    partial_counts = map_batches(
        aligned.select("links"), "pair long, documents long", _count_pairs
    )
    pair = col("pair")
    documents = col("documents")
    pair_counts = (
        partial_counts.groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
        .select(
            shiftright(pair, _ID_BITS).cast("int").alias("a"),
            (pair % (1 << _ID_BITS)).cast("int").alias("b"),
            "documents",
        )
    )
    # Each window partition is bounded by the vocabulary size of B.
    max_documents = F.max(documents).over(Window.partitionBy("a"))
    return pair_counts.withColumn("is_best", documents == max_documents)


@releasing_steps
def weigh_links(aligned: DataFrame, held_pairs: int = 2_000_000) -> DataFrame:
    """Replace each row's ``links`` with scores based on corpus-wide ``count_aligned_pairs``.

    ``n_links`` counts the links, ``n_best`` counts those whose pair ``is_best``, and ``count_sum``
    sums their pairs' document frequencies. All three are 0 for a row without links. Every row
    counts as a document, including duplicates. Existing columns with these names are overwritten,
    and empty input returns no rows.

    Up to ``held_pairs`` of the most frequent pairs are broadcast to avoid shuffling hot keys. The
    remaining pairs are joined. This limit does not affect the result.
    """
    row_id_col = temp_column_name()
    scores_col = temp_column_name()
    row_struct = struct(
        "*", monotonically_increasing_id().alias(row_id_col)
    ).dropFields("links")
    indexed_df = materialize(aligned.select(row_struct.alias("row"), "links"))
    pair_counts = materialize(count_aligned_pairs(indexed_df))
    top_pairs = aligned.sparkSession.sparkContext.broadcast(
        _collect_top_pairs(pair_counts, held_pairs)
    )
    schema = "n_links long, n_best long, count_sum long, rest array<struct<pair: long, uses: long>>"
    partial_df = with_computed_columns(
        indexed_df,
        col("links"),
        schema,
        lambda batch: _score_links(batch, *top_pairs.value),
    )
    partial_df = materialize(partial_df.drop("links")).withColumn(
        "serial", col("row")[row_id_col]
    )
    top_pairs.destroy()

    occurrences = col("uses")
    remaining_df = (
        partial_df.select("serial", inline("rest"))
        .join(pair_counts.withColumn("pair", _pair_key_column()), "pair")
        .groupBy("serial")
        .agg(
            F.sum(when(col("is_best"), occurrences)).alias("more_best"),
            F.sum(occurrences * col("documents")).alias("more_counts"),
        )
    )
    scores = struct(
        "n_links",
        (col("n_best") + zeroifnull("more_best")).alias("n_best"),
        (col("count_sum") + zeroifnull("more_counts")).alias("count_sum"),
    )
    scored_df = partial_df.join(remaining_df, "serial", "left").select(
        "row.*", scores.alias(scores_col)
    )
    return flatten_struct(scored_df, scores_col).drop(row_id_col)


@kept_while_used
def _load_tokenizers(definition: str, model: bytes) -> tuple[TokenizerPair, pa.Array]:
    """Load both tokenizers and build a string lookup table of every ID with each delimiter."""
    vocab_a = Vocabulary.of_byte_bpe(definition)
    vocab_b = Vocabulary.of_sentence_pieces(model)
    ids = range(max(len(vocab_a.sizes), len(vocab_b.sizes)))
    labels = pa.array(
        [f"{id_}{delimiter}" for id_ in ids for delimiter in (",", "|", ";", "")]
    )
    return TokenizerPair(vocab_a, vocab_b), labels


def _format_alignment(
    a: TokenizedBatch, b: TokenizedBatch, labels: pa.Array, count: int
) -> pa.Array:
    delimiter_indices = np.concatenate(
        [_is_run_end(a.groups), 2 * _is_run_end(b.groups) + _is_run_end(b.owners)]
    )
    order = np.argsort(np.concatenate([a.groups, b.groups]), kind="stable")
    tokens = labels.take(
        (4 * np.concatenate([a.ids, b.ids]) + delimiter_indices)[order]
    )
    return pc.binary_join(
        _to_list_array(tokens, np.concatenate([a.owners, b.owners])[order], count), ""
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("pair", use_threads=False)
        totals = grouped.aggregate([("count", "sum")])
        return pa.table({"pair": totals["pair"], "count": totals["count_sum"]})

    def to_numpy_columns(table: pa.Table) -> list[np.ndarray]:
        return [column.to_numpy() for column in table.columns]

    buffer = []
    for batch in batches:
        batch_counts = np.unique(_encode_pair_keys(batch["links"]), return_counts=True)
        buffer.append(pa.table(list(batch_counts), ["pair", "count"]))
        if sum(map(len, buffer)) >= _HELD_PAIRS:
            buffer = [sum_counts(buffer)]
            if len(buffer[0]) >= _HELD_PAIRS // 2:
                yield to_numpy_columns(buffer.pop())
    if buffer:
        yield to_numpy_columns(sum_counts(buffer))


def _collect_top_pairs(
    pair_counts: DataFrame, max_pairs: int
) -> tuple[np.ndarray, ...]:
    """Collect the sorted keys, ``documents`` and ``is_best`` of up to ``max_pairs`` top pairs."""
    frequency_bucket = floor(4 * log2("documents"))
    bucket_sizes = sorted(
        pair_counts.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    running_totals = accumulate(size for _, size in bucket_sizes)
    top_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, running_totals)
        if total <= max_pairs
    ]
    top_pairs = pair_counts.where(frequency_bucket.isin(top_buckets)).select(
        _pair_key_column(), "documents", "is_best"
    )
    return tuple(
        column.to_numpy() for column in top_pairs.toArrow().sort_by("pair").columns
    )


def _score_links(
    link_batch: pa.Array, keys: np.ndarray, documents: np.ndarray, is_best: np.ndarray
) -> list:
    """Return each row's link count, both scores over the broadcast pairs, and unmatched pairs."""
    pairs = _encode_pair_keys(link_batch)
    counts_by_row = link_batch.flatten()[2]
    counts = counts_by_row.flatten().to_numpy()
    lengths = pc.list_value_length(counts_by_row).fill_null(0).to_numpy()
    encoded = pa.array(pairs).dictionary_encode()
    positions = np.searchsorted(keys, encoded.dictionary.to_numpy())[
        encoded.indices.to_numpy()
    ]
    matched = positions < len(keys)
    matched[matched] = keys[positions[matched]] == pairs[matched]
    offsets = np.append(0, np.cumsum(lengths))

    def sum_by_row(
        weights: np.ndarray | int, selection: np.ndarray | slice
    ) -> np.ndarray:
        terms = np.zeros(len(pairs) + 1, np.int64)
        terms[1:][selection] = counts[selection] * weights
        return np.diff(np.cumsum(terms)[offsets])

    unmatched_pairs = pa.StructArray.from_arrays(
        [pairs[~matched], counts[~matched]], ["pair", "uses"]
    )
    return [
        sum_by_row(1, slice(None)),
        sum_by_row(is_best[positions[matched]], matched),
        sum_by_row(documents[positions[matched]], matched),
        _to_list_array(
            unmatched_pairs,
            np.repeat(np.arange(len(lengths)), lengths)[~matched],
            len(lengths),
        ),
    ]


def _pair_key_column() -> Column:
    return (shiftleft(col("a").cast("long"), _ID_BITS) + col("b")).alias("pair")


def _encode_pair_keys(link_batch: pa.Array) -> np.ndarray:
    a, b, _ = (field.flatten().to_numpy() for field in link_batch.flatten())
    return (a.astype(np.int64) << _ID_BITS) + b


def _is_run_end(values: np.ndarray) -> np.ndarray:
    """Flag the last element of each run of equal values in an ascending, non-negative array."""
    return np.diff(values, append=-1) != 0


def _to_list_array(values, row_indices: np.ndarray, count: int) -> pa.ListArray:
    offsets = np.searchsorted(row_indices, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
