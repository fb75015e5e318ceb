"""Encode texts with a byte-level BPE tokenizer and a SentencePiece model, and align the tokens."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelmart.llm.token_ids import BYTE_TO_CODE_POINT
from reelmart.llm.words import WordEncodingCache, Words, expand_ranges

_SPACE_MARK = "▁"
_CACHE_MAX_BYTES = 128 << 20
# Sentinel that terminates each tokenizer's IDs within a word's cache entry.
_TURN = -1
# UTF-8 lead bytes of all non-ASCII whitespace and of the SentencePiece space marker.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)


class TokenizedBatch(NamedTuple):
    """One tokenizer's batch output: each token's ID, text index and alignment group, in order."""

    ids: np.ndarray
    owners: np.ndarray
    groups: np.ndarray


class Vocabulary:
    """A tokenizer's word encoding function and its mapping from token IDs to bytes."""

    def __init__(
        self,
        token_bytes: list[bytes],
        encode: Callable[[list[str]], Iterable[list[int]]],
    ):
        self.spellings = pa.array(token_bytes, pa.binary())
        self.sizes = pc.binary_length(self.spellings).to_numpy().astype(np.int64)
        self.encode = encode

    @classmethod
    def of_byte_bpe(cls, definition: str) -> "Vocabulary":
        """Load a byte-level tokenizer from JSON. Special token strings are encoded as plain text."""
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer["use_regex"]
        ):
            raise ValueError(
                "tokenizer A must be byte-level, split words and not normalise"
            )
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        byte_decoder = {
            code_point: byte for byte, code_point in BYTE_TO_CODE_POINT.items()
        }
        tokens = (
            tokenizer.id_to_token(id_) or ""
            for id_ in range(tokenizer.get_vocab_size())
        )
        token_bytes = [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]

        def encode(words: list[str]) -> Iterable[list[int]]:
            return (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    words, add_special_tokens=False
                )
            )

        return cls(token_bytes, encode)

    @classmethod
    def of_sentence_pieces(cls, model: bytes) -> "Vocabulary":
        """Load a serialised SentencePiece model. The model adds each word's leading space itself."""
        processor = SentencePieceProcessor(model_proto=model)
        pieces = [processor.id_to_piece(id_) for id_ in range(len(processor))]
        if any(re.search(f"[^{_SPACE_MARK}]{_SPACE_MARK}", piece) for piece in pieces):
            raise ValueError("tokenizer B must have no piece that spans two words")

        def decode_piece(id_: int, piece: str) -> bytes:
            if processor.is_byte(id_):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            return piece.replace(_SPACE_MARK, " ").encode()

        def encode(words: list[str]) -> Iterable[list[int]]:
            return (
                processor.encode([word[1:] for word in words], num_threads=1)
                if words
                else ()
            )

        return cls([decode_piece(*entry) for entry in enumerate(pieces)], encode)

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to a single byte string."""
        token_bytes = pa.ListArray.from_arrays(
            ids.offsets, self.spellings.take(ids.values)
        )
        return pc.binary_join(token_bytes, b"")


class TokenizerPair:
    """Two tokenizers with a shared cache, so each distinct word is looked up only once."""

    def __init__(self, first: Vocabulary, second: Vocabulary):
        self.vocabularies = (first, second)
        self._memo = WordEncodingCache(self._encode_words, _CACHE_MAX_BYTES)

    def pair(self, texts: pa.Array) -> tuple[TokenizedBatch, TokenizedBatch]:
        """Prefix each text with a space, encode it with both tokenizers and assign alignment groups.

        A text yields no tokens if it is empty or does not round-trip through both tokenizers.
        """
        texts = texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        encoded = self._encode(prefixed)
        decoded = map(Vocabulary.spell, self.vocabularies, encoded)
        is_lossless = pc.and_(
            *(
                pc.equal(text_bytes, prefixed.cast(pa.binary()))
                for text_bytes in decoded
            )
        )
        valid_idx = np.flatnonzero(is_lossless.to_numpy(zero_copy_only=False))
        encoded = [id_lists.filter(is_lossless) for id_lists in encoded]
        token_ids = [id_lists.flatten().to_numpy() for id_lists in encoded]
        text_idx = [
            np.repeat(valid_idx, pc.list_value_length(id_lists).to_numpy())
            for id_lists in encoded
        ]
        groups = coalesce(
            *(
                vocabulary.sizes[ids]
                for vocabulary, ids in zip(self.vocabularies, token_ids)
            )
        )
        return tuple(map(TokenizedBatch, token_ids, text_idx, groups))

    def _encode(self, texts: pa.Array) -> list[pa.ListArray]:
        encoded = self._memo.encode(_split_before_spaces(texts), len(texts))
        interleaved = np.frombuffer(b"".join(encoded), np.int32)
        offsets = np.cumsum([0, *map(len, encoded)]) // interleaved.itemsize
        is_sentinel = interleaved == _TURN
        is_second = np.logical_xor.accumulate(is_sentinel)
        indices_by_tokenizer = (
            np.flatnonzero(mask & ~is_sentinel) for mask in (~is_second, is_second)
        )
        return [
            pa.ListArray.from_arrays(
                indices.searchsorted(offsets).astype(np.int32), interleaved[indices]
            )
            for indices in indices_by_tokenizer
        ]

    def _encode_words(self, words: list[str]) -> Iterable[bytes]:
        encoding_pairs = zip(
            *(vocabulary.encode(words) for vocabulary in self.vocabularies)
        )
        return (
            array("i", [*first, _TURN, *second, _TURN]).tobytes()
            for first, second in encoding_pairs
        )


def coalesce(first_sizes: np.ndarray, second_sizes: np.ndarray) -> list[np.ndarray]:
    """Assign group IDs to two token sequences by merging overlapping byte ranges of the given sizes.

    Sorted by start offset, a token starts a new group if no earlier token extends past its start.
    Both sequences line up at every text boundary, so no group spans two texts.
    """
    sizes = np.concatenate([first_sizes, second_sizes])
    ends = np.concatenate([np.cumsum(first_sizes), np.cumsum(second_sizes)])
    starts = ends - sizes
    order = np.lexsort((np.arange(len(sizes)) >= len(first_sizes), starts))
    max_ends = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(sizes), np.int64)
    groups[order[1:]] = np.cumsum(starts[order[1:]] >= max_ends[:-1])
    return np.split(groups, [len(first_sizes)])


def links(
    a: TokenizedBatch, b: TokenizedBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, both IDs and count for each text's distinct same-group token pairs.

    Repeated IDs within a group are aggregated first. This keeps the cost linear rather than
    quadratic for a long run of one character, where the token boundaries may never line up.
    """
    a_base, b_base = (int(batch.ids.max(initial=0)) + 1 for batch in (a, b))
    a_keys, a_counts = np.unique(a.groups * a_base + a.ids, return_counts=True)
    b_keys, b_counts = np.unique(b.groups * b_base + b.ids, return_counts=True)
    (a_groups, a_ids), (b_groups, b_ids) = np.divmod(a_keys, a_base), np.divmod(
        b_keys, b_base
    )
    b_group_sizes = np.bincount(b_groups)
    a_idx, b_idx = expand_ranges(
        (np.cumsum(b_group_sizes) - b_group_sizes)[a_groups], b_group_sizes[a_groups]
    )

    group_to_text = np.zeros(len(b_group_sizes), np.int64)
    group_to_text[a.groups] = a.owners
    pair_keys = (group_to_text[a_groups] * a_base + a_ids)[a_idx] * b_base + b_ids[
        b_idx
    ]
    unique_keys, counts = np.unique(pair_keys, return_counts=True)
    extra_counts = a_counts[a_idx] * b_counts[b_idx] - 1
    repeated_idx = np.flatnonzero(extra_counts)
    np.add.at(
        counts,
        np.searchsorted(unique_keys, pair_keys[repeated_idx]),
        extra_counts[repeated_idx],
    )
    text_token_keys, second_ids = np.divmod(unique_keys, b_base)
    return *np.divmod(text_token_keys, a_base), second_ids, counts


def _split_before_spaces(texts: pa.Array) -> Words:
    """Split texts before spaces that follow non-whitespace. Neither tokenizer looks across these.

    Does not split where the preceding bytes are ambiguous, or just before a text's last byte.
    """
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy())
    buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_buffer()
    data = np.frombuffer(buffer, np.uint8)
    space_idx = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (data.take(space_idx - lag, mode="clip") for lag in (1, 2, 3))
    follows_word = (prev1 > ord(" ")) & (prev2 != _TWO_BYTE_SPACE_LEAD)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx[follows_word & ~np.isin(prev3, _THREE_BYTE_SPACE_LEADS)]] = (
        True
    )
    is_boundary[text_ends - 1] = False
    is_boundary[np.append(text_ends, 0)] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), buffer
    )
    offsets = np.searchsorted(boundaries, np.append(0, text_ends)).astype(np.int32)
    return Words.of(pa.ListArray.from_arrays(offsets, words))
