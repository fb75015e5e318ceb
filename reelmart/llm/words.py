"""Dictionary-encode the words in a batch of texts, so each distinct word is processed once."""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain, filterfalse
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from xxhash import xxh3_64_intdigest


class Words(NamedTuple):
    """Dictionary-encoded words: word ``i`` is ``distinct[codes[i]]``, from text ``owners[i]``."""

    distinct: list[str]
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        """Build from one word list per text, dropping empty words."""
        flat_words = word_lists.flatten()
        is_non_empty = pc.greater(pc.binary_length(flat_words), 0)
        encoded = flat_words.filter(is_non_empty).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        text_indices = pc.list_parent_indices(word_lists).filter(is_non_empty)
        return cls(vocabulary, encoded.indices.to_numpy(), text_indices.to_numpy())

    def cut(self, split_word: Callable[[str], Sequence[str]]) -> "Words":
        """Replace each word with the zero or more parts returned by ``split_word``."""
        flat_parts, offsets = [], [0]
        for word in self.distinct:
            flat_parts += split_word(word)
            offsets.append(len(flat_parts))
        parts = Words.of(
            pa.ListArray.from_arrays(offsets, pa.array(flat_parts, pa.string()))
        )
        counts = np.bincount(parts.owners, minlength=len(self.distinct))
        word, part = expand_ranges(
            (np.cumsum(counts) - counts)[self.codes], counts[self.codes]
        )
        return Words(parts.distinct, parts.codes[part], self.owners[word])


class WordEncodingCache:
    """Encodes texts word by word, using a size-bounded cache of word encodings.

    On overflow, the newest entries are evicted until the cache is at 75% of capacity, because
    frequent words tend to be seen first.
    """

    _ENTRY_OVERHEAD = 130

    def __init__(
        self, encode_words: Callable[[list[str]], Iterable[bytes]], capacity_bytes: int
    ):
        self._encode_words = encode_words
        self._capacity = capacity_bytes
        self._known, self._size = {}, 0

    def encode(self, words: Words, num_texts: int) -> list[bytes]:
        """Return the concatenated word encodings for each of the ``num_texts`` texts."""
        cache = self._known
        misses = list(filterfalse(cache.__contains__, words.distinct))
        encoded = list(self._encode_words(misses))
        cache.update(zip(misses, encoded, strict=True))
        encodings_by_code = pa.array(
            list(map(cache.__getitem__, words.distinct)), pa.binary()
        )
        self._size += sum(
            map(len, chain(misses, encoded))
        ) + self._ENTRY_OVERHEAD * len(misses)
        if self._size > self._capacity:
            while self._size > self._capacity * 3 // 4:
                word, encoding = cache.popitem()
                self._size -= len(word) + len(encoding) + self._ENTRY_OVERHEAD
        offsets = np.searchsorted(words.owners, np.arange(num_texts + 1)).astype(
            np.int32
        )
        encodings_by_text = pa.ListArray.from_arrays(
            offsets, encodings_by_code.take(words.codes)
        )
        return pc.binary_join(encodings_by_text, b"").to_pylist()


def split_at_spaces(texts: pa.Array) -> Words:
    """Split each text on ASCII whitespace."""
    return Words.of(pc.ascii_split_whitespace(texts))


def find_lowercase_words(texts: pa.Array, word_pattern: regex.Pattern) -> Words:
    """Return the matches of ``word_pattern`` in the lowercased texts.

    The pattern must never match whitespace, and must match any sequence of letters, including one
    followed by a period or comma.
    """

    def find_matches(token: str) -> Sequence[str]:
        stripped = token.rstrip(".,").lower()
        return (
            (stripped,) if stripped.isalpha() else word_pattern.findall(token.lower())
        )

    return split_at_spaces(texts).cut(find_matches)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + count)`` into flat arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - (np.cumsum(counts) - counts))[range_ids],
    )


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, map(str.encode, words)), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def build_sorted_hash_sets(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> pa.ListArray:
    """Return the distinct hashes of each text, sorted ascending as signed integers.

    ``text_ids`` holds the text index of each hash and must be sorted ascending.
    """
    values = hashes.astype(np.int64)
    for text_hashes in np.split(
        values, np.searchsorted(text_ids, np.arange(1, num_texts))
    ):
        text_hashes.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (text_ids[1:] != text_ids[:-1])
    offsets = np.searchsorted(text_ids[is_first], np.arange(num_texts + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values[is_first])
