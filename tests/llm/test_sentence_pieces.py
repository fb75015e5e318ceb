import random
from functools import cache
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reelmart.llm.corpus import PIECE_MODEL, resolve_tokenizer_path
from reelmart.llm.queries import sentence_piece_ids
from reelmart.llm.sentence_pieces import decode, encode
from reelmart.llm.viterbi import StreamingViterbi
from reelmart.llm.words import WordEncodingCache, split_at_spaces
from tests.llm.support import EDGE_CASE_TEXTS, collect_ordered_by_id, documents, prose
from tests.support import sample_dir

MODEL = resolve_tokenizer_path(PIECE_MODEL)


def write_model_with_type(output_dir: Path, model_type: int) -> str:
    """Write a copy of the model with a different model type and return its path.

    The type field is located by the vocabulary size (32,000) that follows it in the file.
    """
    path = output_dir / "retyped.model"
    fields = b"\x18%c\x20\x80\xfa\x01"
    path.write_bytes(Path(MODEL).read_bytes().replace(fields % 2, fields % model_type))
    return str(path)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.text("abcd", max_size=60),
)
def test_streaming_viterbi_finds_optimal_path(scores, text):
    def score_piece(previous, piece):
        return scores.get(piece, -20)

    @cache
    def best_score(suffix):
        prefixes = [
            suffix[:n]
            for n in range(1, len(suffix) + 1)
            if n == 1 or suffix[:n] in scores
        ]
        return max(
            (
                score_piece("", prefix) + best_score(suffix[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    pieces = list(StreamingViterbi(scores, score_piece).segment(text))

    assert "".join(pieces) == text
    assert sum(score_piece("", piece) for piece in pieces) == best_score(text)


def test_streaming_viterbi_emits_pieces_from_unbounded_input():
    viterbi = StreamingViterbi(
        ["ab", "abc", "cd"], lambda previous, piece: -1 / len(piece)
    )

    assert list(islice(viterbi.segment(cycle("abcd")), 4)) == ["ab", "cd", "ab", "cd"]


def test_token_ids_match_reference_bpe_model(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aeinrst  \n=-.,:_é梦\U0001d518", k=200))
        for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        " " * 70,
        "=" * 99,
        "<s> </s> <unk> <0x41>",
    ]

    encoded_df = encode(documents(spark, texts), MODEL)

    non_null_texts = [text or "" for text in texts]
    assert collect_ordered_by_id(encoded_df, "ids") == SentencePieceProcessor(
        MODEL
    ).encode(non_null_texts)
    assert collect_ordered_by_id(decode(encoded_df, MODEL), "decoded") == non_null_texts


def test_path_scores_match_reference_unigram_model(spark, tmp_path):
    path = write_model_with_type(tmp_path, 1)
    processor = SentencePieceProcessor(path)
    texts = [prose(30, seed) for seed in range(50)]

    encodings = collect_ordered_by_id(encode(documents(spark, texts), path), "ids")

    assert processor.decode(encodings) == texts
    for actual_ids, text in zip(encodings, texts, strict=True):
        best_ids = processor.nbest_encode(text, nbest_size=2)[0]
        assert sum(processor.get_score(actual_ids)) == sum(
            processor.get_score(best_ids)
        )


def test_rejects_unsupported_model_types(spark, tmp_path):
    with pytest.raises(ValueError, match="unigram or BPE"):
        encode(documents(spark, ["text"]), write_model_with_type(tmp_path, 3))


def test_decode_handles_null_special_and_invalid_ids(spark):
    id_lists = [None, [], [1, 2], [0], [None], [-5], [10**6], [3 + 0xFF]]
    ids_df = spark.createDataFrame(list(enumerate(id_lists)), "id long, ids array<int>")

    assert collect_ordered_by_id(decode(ids_df, MODEL), "decoded") == [
        "",
        "",
        "",
        *["⁇ "] * 4,
        "�",
    ]


def test_flags_text_that_does_not_round_trip(spark):
    assert collect_ordered_by_id(
        encode(documents(spark, ["a b", "a▁b"]), MODEL), "round_trip"
    ) == [True, False]


def test_cache_eviction_does_not_change_encodings():
    word_cache = WordEncodingCache(
        lambda words: [word.upper().encode() for word in words], 1000
    )

    for text in [prose(40, seed) for seed in range(5)] * 2:
        words = split_at_spaces(pa.array([text, ""]))
        assert word_cache.encode(words, 2) == [
            text.replace(" ", "").upper().encode(),
            b"",
        ]


def test_sample_corpus_encoding_matches_sentencepiece(spark):
    source_dir = sample_dir("sf0.001")
    texts = (
        pq.read_table(f"{source_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )

    rows = sentence_piece_ids(spark, source_dir).orderBy("doc_id").collect()

    assert [row.ids for row in rows] == SentencePieceProcessor(MODEL).encode(texts)
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
