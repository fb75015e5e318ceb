"""Language identification using word frequencies, with backoff to character n-grams.

Implements Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification"
(2016). A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its longest n-grams that appear in the model.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmart.llm.columns import text_or_empty
from reelmart.llm.sampling import sample_documents
from reelmart.llm.tasks import map_batches, iter_slices, with_computed_columns
from reelmart.llm.words import expand_ranges, find_lowercase_words, hash_words, mix64
from reelmart.llm.worker_memory import task_memory

UNDETERMINED = "und"

_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
# These scripts have no spaces between words, and their character bigrams are already distinctive.
_UNSPACED_SCRIPT_PATTERN = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
# Features are grouped by n-gram order. This sentinel order denotes whole words.
_WHOLE_WORD_ORDER = 0
# A task flushes its counts once it has buffered this many distinct words.
_MAX_WORDS_IN_MEMORY = 150_000
# Number of words per n-gram extraction batch.
_WORD_BATCH_SIZE = 40_000


class _FeatureTable(NamedTuple):
    """Features of one order, sorted by key. Gain is log frequency relative to an unseen feature."""

    keys: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    repeated: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first entry and the entry count for each key."""
        # Search in sorted order for much better cache locality.
        sort_order, (starts, ends) = np.argsort(keys), np.empty(
            (2, len(keys)), np.int64
        )
        starts[sort_order] = np.searchsorted(self.keys, keys[sort_order])
        ends[sort_order] = np.searchsorted(self.keys, keys[sort_order], "right")
        return starts, ends - starts


@dataclass(frozen=True)
class LanguageModel:
    """Per-language word and n-gram features, indexed by n-gram order."""

    languages: list[str]
    features: dict[int, _FeatureTable]
    longest_ngram: int = 5

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return the most likely language and a confidence score for each text."""
        num_texts = len(texts)
        if not self.languages:
            return [UNDETERMINED] * num_texts, np.zeros(num_texts)
        words = find_lowercase_words(texts, _WORD_PATTERN)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(words.owners, word_values[words.codes], num_texts)

        scores = np.column_stack(
            list(map(sum_per_text, self._word_gains(words.distinct)))
        )
        word_counts = np.bincount(words.owners, minlength=num_texts)
        known_ratio = sum_per_text(self._known(words.distinct)) / word_counts.clip(1)
        # Words in a text are not independent, so evidence scales with the square root of the count.
        logits = (scores - scores.max(axis=1, keepdims=True)) / np.sqrt(
            word_counts.clip(1)
        )[:, None]
        labels = np.array([*self.languages, UNDETERMINED], object)
        best_idx = np.where(word_counts > 0, scores.argmax(axis=1), len(self.languages))
        return labels[best_idx].tolist(), known_ratio / np.exp(logits).sum(axis=1)

    def _word_gains(self, words: list[str]) -> np.ndarray:
        """Return a gain matrix of shape (languages, words)."""
        gains = np.zeros((len(self.languages), len(words)))
        is_scored = np.zeros(len(words), bool)
        for order in sorted(
            self.features, key=lambda order: (order != _WHOLE_WORD_ORDER, -order)
        ):
            table, unscored_idx = self.features[order], np.flatnonzero(~is_scored)
            source_idx, keys = _hash_features(
                [words[index] for index in unscored_idx], order
            )
            starts, entry_counts = table.find(keys)
            match_counts = np.bincount(
                unscored_idx[source_idx[entry_counts > 0]], minlength=len(words)
            )
            feature_idx, entry_idx = expand_ranges(starts, entry_counts)
            word_idx = unscored_idx[source_idx[feature_idx]]
            np.add.at(
                gains,
                (table.languages[entry_idx], word_idx),
                table.gains[entry_idx] / match_counts[word_idx],
            )
            is_scored |= match_counts > 0
        return gains

    def _known(self, words: list[str]) -> np.ndarray:
        """Flag words seen more than once in some language, whole or via a highest-order n-gram.

        Short n-grams match any text in the same alphabet, and a feature seen only once may have
        come from the text being classified.
        """
        is_known = np.zeros(len(words), bool)

        def mark_known(order: int, word_idx: np.ndarray) -> None:
            if table := self.features.get(order):
                source_idx, keys = _hash_features(
                    [words[index] for index in word_idx], order
                )
                feature_idx, entry_idx = expand_ranges(*table.find(keys))
                is_known[
                    word_idx[source_idx[feature_idx[table.repeated[entry_idx]]]]
                ] = True

        for order in (_WHOLE_WORD_ORDER, self.longest_ngram):
            mark_known(order, np.flatnonzero(~is_known))
        unspaced_idx = [
            index
            for index in np.flatnonzero(~is_known)
            if _UNSPACED_SCRIPT_PATTERN.search(words[index])
        ]
        mark_known(2, np.array(unspaced_idx, np.int64))
        return is_known


@task_memory()
def train(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    longest_ngram: int = 5,
    max_documents: int = 16_000,
    max_bytes: int = 32 << 20,
) -> LanguageModel:
    """Train a model from word and n-gram counts in a bounded sample of labelled, non-empty texts.

    Sampling is hash-based and takes whole texts, up to ``max_documents`` and ``max_bytes``, split
    equally across languages. These limits also bound the model size, as no features are pruned.
    Duplicate rows count once. Empty training data produces a model with no languages, and more than
    1,000 languages raises an error.
    """
    labelled_df = docs.select(
        col(language).cast("string").alias("language"),
        text_or_empty(text).alias("text"),
    ).where(col("language").isNotNull() & (col("text") != ""))
    partial_counts_df = map_batches(
        sample_documents(labelled_df, max_documents, max_bytes, col("language")),
        "language string, order int, key long, count long",
        lambda batches: _count_features(batches, longest_ngram),
    )
    grouped = partial_counts_df.groupBy("language", "order", "key")
    counts = grouped.agg(F.sum("count").alias("count")).toArrow()
    languages = pc.unique(counts["language"]).sort()
    features = {
        order: _build_feature_table(
            counts.filter(pc.equal(counts["order"], order)), languages
        )
        for order in pc.unique(counts["order"]).to_pylist()
    }
    return LanguageModel(languages.to_pylist(), features, longest_ngram)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, using every word of the text.

    The score is the top language's normalized likelihood times the fraction of known words: those
    seen more than once in training, whole or via a highest-order n-gram. Ties are broken by
    language name. Texts that are null or have no letters get ``und`` with score 0, as do all texts
    if the model has no languages. Rows, including duplicates, are classified independently without
    a shuffle. Existing output columns are overwritten, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs,
        text_or_empty(text),
        schema,
        lambda batch: broadcast_model.value.predict(batch),
    )


def _build_feature_table(counts: pa.Table, languages: pa.Array) -> _FeatureTable:
    """Build the table for one order, assuming unseen features have half the minimum frequency."""
    table = counts.sort_by([("key", "ascending"), ("language", "ascending")])
    language_idx = pc.index_in(table["language"], languages).to_numpy()
    occurrences = table["count"].to_numpy()
    frequencies = occurrences / np.bincount(language_idx, occurrences)[language_idx]
    gains = np.log(2 * frequencies / frequencies.min()).astype(np.float32)
    return _FeatureTable(table["key"].to_numpy(), language_idx, gains, occurrences > 1)


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_ngram: int
) -> Iterator[list]:
    for language, words, weights in _batch_word_counts(_count_words(batches)):
        for order in range(longest_ngram + 1):
            word_idx, keys = _hash_features(words, order)
            encoded_keys = pa.array(keys).dictionary_encode()
            counts = np.bincount(
                encoded_keys.indices.to_numpy(), weights[word_idx]
            ).astype(np.int64)
            yield [
                [language] * len(counts),
                np.full(len(counts), order),
                encoded_keys.dictionary,
                counts,
            ]


def _batch_word_counts(
    word_counts: Iterator[tuple[str, Counter]],
) -> Iterator[tuple[str, list, np.ndarray]]:
    for language, counts in word_counts:
        words = list(counts)
        weights = np.fromiter(counts.values(), np.int64)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch_slice = slice(start, start + _WORD_BATCH_SIZE)
            yield language, words[batch_slice], weights[batch_slice]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Counter]]:
    counts_by_language = defaultdict(Counter)
    for batch in batches:
        for language in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for text_slice in iter_slices(texts):
                words = find_lowercase_words(texts[text_slice], _WORD_PATTERN)
                counts = np.bincount(words.codes).tolist()
                counts_by_language[language.as_py()].update(
                    dict(zip(words.distinct, counts))
                )
                if sum(map(len, counts_by_language.values())) >= _MAX_WORDS_IN_MEMORY:
                    yield from counts_by_language.items()
                    counts_by_language.clear()
    yield from counts_by_language.items()


def _hash_features(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the source word index and 64-bit hash of each feature of the given order."""
    if order == _WHOLE_WORD_ORDER:
        return np.arange(len(words)), hash_words(words).view(np.int64)
    # Pad each word with spaces so that n-grams capture word boundaries.
    code_points = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), "<u4")
    padded_lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    margin = 1 if order == 1 else 0
    ngram_counts = (padded_lengths - order + 1 - 2 * margin).clip(0)
    word_idx, starts = expand_ranges(
        np.cumsum(padded_lengths) - padded_lengths + margin, ngram_counts
    )
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(order):
        keys = mix64(keys + code_points[starts + offset])
    return word_idx, keys.view(np.int64)
