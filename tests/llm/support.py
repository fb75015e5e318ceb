"""Synthetic documents and brute-force reference implementations for the operator tests."""

import random
import re
from collections.abc import Callable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

# Synthetic edge cases that tend to break text handling.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 -- !!",
    "  Ünïcödé İstanbul ß 霧の灯 \U0001d49c\U0001f600 é ﻿\x00\n\nend  ",
    "a" * 3001,
    "the " * 700,
)


def prose(words: int, seed: int, syllables: str = "ka lo mi ner ust ob the dra") -> str:
    """Generate text that mixes common English words with words built from the given syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "is"])
        return "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(words))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by the DataFrame's first column."""
    return [row[column] for row in df.orderBy(df.columns[0]).collect()]


def shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    """Return the distinct word shingles. A non-blank text under `width` words is one shingle."""
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def alike(threshold_percent: int) -> Callable[[set, set], bool]:
    """Return a predicate for whether two non-empty sets meet a Jaccard similarity threshold."""
    return lambda a, b: bool(a) and 100 * len(a & b) >= threshold_percent * len(a | b)


def brute_force_components(items: Mapping, is_linked: Callable) -> list[int]:
    """Compare all pairs and return the smallest id in each item's connected component, in id order."""
    component = {key: key for key in items}
    for left, right in combinations(items, 2):
        if component[left] != component[right] and is_linked(items[left], items[right]):
            low, high = sorted((component[left], component[right]))
            component = {
                key: low if value == high else value for key, value in component.items()
            }
    return [component[key] for key in sorted(items)]
