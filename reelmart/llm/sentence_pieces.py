"""Encode text as SentencePiece ids using streaming Viterbi search, and decode ids back to text.

For a unigram model, a path's score is the sum of its pieces' log probabilities. A BPE model has
merge priorities instead, but its encoding is the only path on which every pair of adjacent pieces,
re-encoded in isolation, yields the same two pieces. All other transitions score negative infinity,
so the same search reproduces the model's ids for both model types. The ``sentencepiece`` package
supplies only the vocabulary and the text normaliser.
"""

import re
from array import array
from collections.abc import Iterator
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from sentencepiece import SentencePieceProcessor

from reelmart.llm.columns import text_or_empty
from reelmart.llm.tasks import with_computed_columns
from reelmart.llm.viterbi import StreamingViterbi
from reelmart.llm.words import WordEncodingCache, Words
from reelmart.llm.worker_memory import kept_while_used

SPACE_MARK = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER_SPEC, _TYPE = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
# A unigram model scores an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
# Holds about a million words. Segmenting a word costs roughly 50 times as much as a cache lookup.
_CACHE_BYTES = 150 << 20

_WORD_PATTERN = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")


def encode(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the full text's token ids, and ``round_trip``, whether they decode back to it.

    A null text is treated as empty and has no ids. Out-of-vocabulary characters fall back to byte
    pieces if the model has them; otherwise each run becomes one unknown id. Rows are encoded
    independently, including duplicates. Existing output columns are overwritten, and empty input
    returns no rows.
    """
    model = _broadcast_model(docs, model_path)

    def encode_and_verify(batch: pa.Array) -> list:
        codec = _get_codec(model.value)
        texts = batch.to_pylist()
        ids = codec.encode(texts)
        return [ids, list(map(str.__eq__, texts, codec.decode(ids)))]

    schema = "ids array<int>, round_trip boolean"
    return with_computed_columns(docs, text_or_empty(text), schema, encode_and_verify)


def decode(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the normalised text decoded from the ids. A null array decodes to "".

    Control ids produce no text, null or out-of-range ids decode to the unknown piece, and byte
    pieces that are invalid UTF-8 decode to U+FFFD. The format cannot distinguish the character
    U+2581 from a space.
    """
    model = _broadcast_model(df, model_path)
    id_lists = coalesce(ids, F.array())
    return with_computed_columns(
        df,
        id_lists,
        "decoded string",
        lambda batch: [_get_codec(model.value).decode(batch)],
    )


class _Codec:
    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        model_type, types = _read_types(model)
        if model_type not in (_UNIGRAM, _BPE) or set(types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "expected a unigram or BPE model without user-defined pieces"
            )
        pieces = processor.id_to_piece(list(range(len(types))))
        self._normalize = processor.normalize
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)
        self._unknown_id = processor.unk_id()
        self._ids = {pieces[i]: i for i, kind in enumerate(types) if kind == _NORMAL}
        self._byte_ids = {
            int(pieces[i].strip("<>"), 16): i
            for i, kind in enumerate(types)
            if kind == _BYTE
        }
        self._scores = {piece: processor.get_score(i) for piece, i in self._ids.items()}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY

        id_to_bytes = {
            i: piece.replace(SPACE_MARK, " ").encode() for piece, i in self._ids.items()
        }
        id_to_bytes |= {i: bytes([byte]) for byte, i in self._byte_ids.items()}
        id_to_bytes[self._unknown_id] = processor.decode([self._unknown_id]).encode()
        self._spellings = pa.array([id_to_bytes.get(i, b"") for i in range(len(types))])

        score_fn = self._merge_gain if model_type == _BPE else self._unigram_gain
        self._search = StreamingViterbi(self._ids, score_fn)
        # All paths pass through any boundary that no piece can span. The words between such
        # boundaries are segmented independently so that their ids can be cached.
        self._by_word = SPACE_MARK in self._ids and all(
            map(_WORD_PATTERN.fullmatch, self._ids)
        )
        self._stops = "".join(char for char in ".,;:!?" if char in self._ids)
        self._spanned = {
            left + right for piece in self._ids for left, right in pairwise(piece)
        }
        self._memo = WordEncodingCache(
            lambda words: map(self._packed_ids, words), _CACHE_BYTES
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        split = _WORD_PATTERN.findall if self._by_word else lambda text: [text]
        words = pa.array(
            [split(self._normalize(text)) for text in texts], pa.list_(pa.string())
        )
        packed = self._memo.encode(Words.of(words).cut(self._before_stop), len(texts))
        return pa.array(
            [np.frombuffer(ids, np.intc) for ids in packed], pa.list_(pa.int32())
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._spellings.take(ids)), b""
        )
        prefix = b" " if self._adds_space else b""
        return [
            text.removeprefix(prefix).decode(errors="replace")
            for text in joined.to_pylist()
        ]

    def _before_stop(self, word: str) -> tuple[str, ...]:
        end = len(word.rstrip(self._stops))
        if 0 < end < len(word) and word[end - 1 : end + 1] not in self._spanned:
            return word[:end], word[end:]
        return (word,)

    def _packed_ids(self, text: str) -> bytes:
        ids = array("i")
        for piece in self._search.segment(text):
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            elif not ids or ids[-1] != self._unknown_id:
                ids.append(self._unknown_id)
        return ids.tobytes()

    def _unigram_gain(self, previous: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_gain(self, previous: str, piece: str) -> float:
        symbols = list(previous + piece)
        while len(symbols) > 1:
            priorities = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            if (max_priority := max(priorities)) == -inf:
                break
            merge_index = priorities.index(max_priority)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return 0.0 if symbols[-1] == piece else -inf


@kept_while_used
def _get_codec(model: bytes) -> _Codec:
    """Return the worker's codec, which is reused across tasks along with its word cache."""
    return _Codec(model)


def _broadcast_model(df: DataFrame, model_path: str):
    model = Path(model_path).read_bytes()
    _get_codec(model)
    return df.sparkSession.sparkContext.broadcast(model)


def _read_types(model: bytes) -> tuple[int, list[int]]:
    """Parse the model type and piece types, which ``SentencePieceProcessor`` does not expose."""
    fields = list(_fields(model))
    pieces = [
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer_spec = dict(_fields(dict(fields).get(_TRAINER_SPEC, b"")))
    return trainer_spec.get(_TYPE, _UNIGRAM), [
        piece.get(_TYPE, _NORMAL) for piece in pieces
    ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size = {1: 8, 5: 4}.get(wire_type)
            if size is None:
                size, position = _read_varint(message, position)
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
