"""Tests for cross-tokenizer alignment. All texts are synthetic."""

import random
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelmart.llm import alignment
from reelmart.llm.corpus import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_table,
    resolve_tokenizer_path,
)
from reelmart.llm.queries import token_alignments
from reelmart.llm.token_pairing import TokenizedBatch, Vocabulary, coalesce, links
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import sample_dir, values

TOKENIZER_FILES = resolve_tokenizer_path(BYTE_TOKENIZER), resolve_tokenizer_path(
    PIECE_MODEL
)


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    bpe = Tokenizer.from_file(TOKENIZER_FILES[0])
    bpe.encode_special_tokens = True
    return bpe, SentencePieceProcessor(model_file=TOKENIZER_FILES[1])


def plain_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Encode the full text with both tokenizers and split at shared token boundaries."""
    bpe, sp = tokenizers()

    def piece_to_bytes(id_):
        piece = sp.id_to_piece(id_).replace("▁", " ")
        return bytes([int(piece[1:-1], 16)]) if sp.is_byte(id_) else piece.encode()

    a = bpe.encode(f" {text}", add_special_tokens=False)
    b = sp.encode(text or "")
    if not text or b"".join(map(piece_to_bytes, b)) != f" {text}".encode():
        return []
    a_by_end = dict(zip(accumulate(map(len, a.tokens)), a.ids))
    b_by_end = dict(zip(accumulate(len(piece_to_bytes(id_)) for id_ in b), b))
    groups = [([], [])]
    for end in sorted(a_by_end.keys() | b_by_end.keys()):
        for token_ids, by_end in zip(groups[-1], (a_by_end, b_by_end)):
            if end in by_end:
                token_ids.append(by_end[end])
        if end in a_by_end and end in b_by_end:
            groups.append(([], []))
    return groups[:-1]


def format_groups(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def linked(groups) -> Counter:
    return Counter(pair for group in groups for pair in product(*group))


def reference_weights(groups_by_doc) -> list[tuple[int, int, int]]:
    pairs_by_doc = list(map(linked, groups_by_doc))
    doc_freq = Counter(pair for pairs in pairs_by_doc for pair in pairs)
    max_freq = defaultdict(int)
    for (a, _), count in doc_freq.items():
        max_freq[a] = max(max_freq[a], count)
    return [
        (
            pairs.total(),
            sum(
                uses
                for pair, uses in pairs.items()
                if doc_freq[pair] == max_freq[pair[0]]
            ),
            sum(uses * doc_freq[pair] for pair, uses in pairs.items()),
        )
        for pairs in pairs_by_doc
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    fragments = [
        *"    \n\t\r\x1c\x85\xa0\u2003\u3000\u200b.é霧\U0001f600",
        "'s",
        "the",
        "Word",
        "1984",
    ]
    random_texts = (
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)
    )
    special_texts = [
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "a ▁ b",
        "▁",
        " ",
        "a ",
        "a  ",
        " " * 70,
    ]
    return [*EDGE_CASE_TEXTS * 2, *special_texts, *random_texts, prose(120_000, 1)]


def test_tokens_groups_and_links_match_brute_force(spark, texts):
    rows = (
        alignment.align(documents(spark, texts), *TOKENIZER_FILES)
        .orderBy("doc_id")
        .collect()
    )

    for row, groups in zip(rows, map(plain_groups, texts), strict=True):
        assert (row.groups, row.n_groups) == (
            format_groups(groups),
            len(groups),
        ), row.text
        assert row.a_ids == [id_ for ids, _ in groups for id_ in ids]
        assert row.b_ids == [id_ for _, ids in groups for id_ in ids]
        assert list(zip(*row.links)) == [
            (*pair, n) for pair, n in sorted(linked(groups).items())
        ]


@pytest.mark.parametrize("held_pairs", [0, 60, 1_000_000])
def test_weights_match_brute_force_for_any_in_memory_pair_limit(
    spark, texts, held_pairs
):
    docs = documents(spark, texts[:400])
    aligned_df = alignment.align(docs, *TOKENIZER_FILES).selectExpr(
        "doc_id", "links", "'own' AS serial"
    )

    weighted_df = alignment.weigh_links(
        aligned_df.selectExpr("*", "'old' AS n_best"), held_pairs
    )

    expected = reference_weights(map(plain_groups, texts[:400]))
    assert values(
        weighted_df, "doc_id", "serial", "n_links", "n_best", "count_sum"
    ) == [(doc_id, "own", *weights) for doc_id, weights in enumerate(expected)]


def test_handles_tables_without_rows_or_tokens(spark):
    aligned_df = alignment.align(documents(spark, [None, "", "▁"]), *TOKENIZER_FILES)

    assert values(alignment.weigh_links(aligned_df.select("links"))) == [(0, 0, 0)] * 3
    assert alignment.weigh_links(aligned_df.limit(0)).collect() == []


def test_large_group_is_not_expanded_into_cross_product():
    count = 300_000
    groups = coalesce(np.full(count, 2), np.array([1, *[2] * (count - 1), 1]))
    a, b = (
        TokenizedBatch(np.full(len(ids), 7), np.zeros(len(ids), int), ids)
        for ids in groups
    )

    assert [column.tolist() for column in links(a, b)] == [
        [0],
        [7],
        [7],
        [count * (count + 1)],
    ]


def test_task_flushes_partial_counts_when_buffer_is_full(monkeypatch):
    monkeypatch.setattr(alignment, "_HELD_PAIRS", 8)
    rows = [
        {"links": {"a": [0, 0], "b": [1, 2 + n // 3], "uses": [5, 5]}}
        for n in range(30)
    ]

    batches = list(
        alignment._count_pairs(pa.RecordBatch.from_pylist([row]) for row in rows)
    )

    totals = sum((Counter(dict(zip(*columns))) for columns in batches), Counter())
    assert len(batches) > 1 and totals == {1: 30} | dict.fromkeys(range(2, 12), 3)


def test_rejects_tokenizer_that_modifies_text():
    with open(resolve_tokenizer_path(WORD_TOKENIZER), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="byte-level"):
            Vocabulary.of_byte_bpe(file.read())


def test_sample_corpus_matches_brute_force(spark):
    data_dir = sample_dir("sf0.001")
    docs = values(read_table(spark, data_dir, "documents"), "doc_id", "text")
    groups_by_doc = [plain_groups(text) for _, text in docs]

    assert values(token_alignments(spark, data_dir)) == [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            *weights,
            sha256(format_groups(groups).encode()).hexdigest() if groups else "",
        )
        for (doc_id, _), groups, weights in zip(
            docs, groups_by_doc, reference_weights(groups_by_doc)
        )
    ]
