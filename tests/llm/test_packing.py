import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from reelmart.llm import packing
from reelmart.llm.corpus import WORD_TOKENIZER, read_table, resolve_tokenizer_path
from reelmart.llm.queries import packed_pieces
from reelmart.llm.token_ids import encoder
from tests import support
from tests.llm.support import EDGE_CASE_TEXTS, collect_ordered_by_id, documents, prose

LENGTHS = st.lists(st.integers(1, 30), max_size=10)


def count_valid_sequences(rows, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets
        assert end <= capacity
    return len(sequences)


@settings(deadline=None, database=None)
@given(LENGTHS, st.integers(0, 60))
def test_best_fit_combination_is_optimal(lengths, capacity):
    subsets = (
        subset for n in range(len(lengths) + 1) for subset in combinations(lengths, n)
    )

    best_fit = packing.find_best_fit_combination(Counter(lengths), capacity)

    assert best_fit <= Counter(lengths)
    assert sum(best_fit.elements()) == max(
        sum(subset) for subset in subsets if sum(subset) <= capacity
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**12)))
def test_plan_uses_each_piece_once_with_bounded_pattern_count(histogram):
    plan = list(packing.plan_patterns(histogram, 30))

    packed_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 30
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == Counter(histogram)
    assert len(plan) <= 6 * len(histogram)


def test_plan_finds_optimal_packing_where_greedy_fit_fails():
    plan = packing.plan_patterns(Counter([5, 4, 4, 3, 2, 2]), 10)

    assert [sorted(pattern.elements()) for pattern, _ in plan] == [[2, 3, 5], [2, 4, 4]]


def test_per_word_encoding_matches_tokenizer_on_arbitrary_characters():
    rng = random.Random(2)
    tokenizer_json = Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text("utf-8")
    fragments = [
        *map(chr, range(0x400)),
        *[" ", "a", "'s", ".", ",", "\u2003", "<|endoftext|>"] * 60,
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(3000)]
    texts += [
        f"{character} a{character}b {character}." for character in fragments[:0x400]
    ]

    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )

    expected = [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]
    assert encoder(tokenizer_json)(pa.array(texts)) == expected


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_packed_sequences_preserve_document_token_ids(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's A<|endoftext|>b ́x",
        "a " * 63,
        "a " * 64,
        prose(400, 1),
    ]
    path = resolve_tokenizer_path(name)

    packed_df = packing.pack(
        packing.tokenize_and_split(documents(spark, texts), path, 64), 64
    )

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    restored = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) == 64 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    non_null_texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(path).encode_batch(
        non_null_texts, add_special_tokens=False
    )
    assert restored == [[*encoding.ids, 0] for encoding in encodings]


def test_skewed_duplicate_rows_are_spread_across_partitions_and_packed_once(spark):
    rows = [(None, 3, "own", "old")] * 900 + [
        (n, 1 + n % 10, "own", "old") for n in range(300)
    ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, length int, lane string, offset string"
    )

    with support.settings(spark, support.LARGE_SCALE_CONF):
        packed_rows = (
            packing.pack(pieces_df, 10)
            .withColumn("task", spark_partition_id())
            .collect()
        )

    assert Counter(row[:3] for row in packed_rows) == Counter(row[:3] for row in rows)
    assert count_valid_sequences(packed_rows, 10) <= 465
    assert max(Counter(row.task for row in packed_rows).values()) < len(rows) / 2


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    empty_df = packing.tokenize_and_split(
        documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
    )

    assert packing.pack(empty_df).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            spark.createDataFrame([(None,), (0,), (5,), (11,)], "length int"), 10
        )


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark):
    source_dir = support.sample_dir("sf0.01")
    texts = collect_ordered_by_id(read_table(spark, source_dir, "documents"), "text")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = []
    for encoding in tokenizer.encode_batch(texts, add_special_tokens=False):
        ids = np.array([*encoding.ids, 0], "<u4")
        expected += [
            zlib.crc32(ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        ]

    rows = packed_pieces(spark, source_dir).orderBy("doc_id", "piece").collect()

    assert [row.ids_crc32 for row in rows] == expected
    assert (
        count_valid_sequences(rows, 2048)
        <= ceil(sum(row.length for row in rows) / 2048) + 1
    )
