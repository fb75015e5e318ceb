"""Encode text to ``tokenizers`` IDs, caching per word when that gives identical results."""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from itertools import count

import pyarrow as pa
import regex
from tokenizers import Tokenizer

from reelmart.llm.words import WordEncodingCache, split_at_spaces
from reelmart.llm.worker_memory import kept_while_used

# Pipeline config for a tokenizer that lowercases, then splits on and discards whitespace.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN.pattern},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Outside Latin letters and symbols, Python's Unicode rules may differ from the tokenizer's.
_NON_LATIN_PATTERN = "[^!-~¡-ɏ]"

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
BYTE_TO_CODE_POINT = dict(zip(_UNPRINTABLE_BYTES, count(0x100)))

CACHE_BYTES = 56 << 20


@kept_while_used
def encoder(
    definition: str, memo_bytes: int = CACHE_BYTES
) -> Callable[[pa.Array], list[bytes]]:
    """Return a function that encodes texts as packed 32-bit IDs without adding special tokens.

    Each worker reuses the encoder and its word cache (up to ``memo_bytes``) across tasks.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(definition)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    if (
        (config["normalizer"] or {}).get("normalizers") == _NORMALISERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and not any(token["normalized"] for token in config["added_tokens"])
        and all(
            content.split() == [content] and not content.isalpha()
            for content in added_tokens
        )
    ):
        return _WordLevelEncoder(tokenizer, added_tokens, memo_bytes)
    return lambda texts: [
        _encode_full_text(tokenizer, text) for text in texts.to_pylist()
    ]


class _WordLevelEncoder:
    """Encoder that lowercases and splits plain words itself, so the model encodes each only once.

    Any other space-delimited chunk is marked with a leading space and falls back to the full
    tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer, added_tokens: list[str], memo_bytes: int):
        self._tokenizer = tokenizer
        fallback_patterns = [_NON_LATIN_PATTERN, *map(re.escape, added_tokens)]
        self._is_unusual = re.compile("|".join(fallback_patterns)).search
        self._memo = WordEncodingCache(self._encode_words, memo_bytes)

    def __call__(self, texts: pa.Array) -> list[bytes]:
        return self._memo.encode(split_at_spaces(texts).cut(self._parts), len(texts))

    def _parts(self, chunk: str) -> Sequence[str]:
        if chunk.isascii() and chunk.isalpha():
            return (chunk.lower(),)
        if self._is_unusual(chunk):
            return (f" {chunk}",)
        lower = chunk.lower()
        stripped = lower.rstrip(".,")
        return (
            (stripped, lower[len(stripped) :])
            if stripped.isalpha()
            else _WORD_PATTERN.findall(lower)
        )

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if word[0] == " ":
                yield _encode_full_text(self._tokenizer, word)
                continue
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
            yield array("I", [token.id for token in tokenize(word)]).tobytes()


def _encode_full_text(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
