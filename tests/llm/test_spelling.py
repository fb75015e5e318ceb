"""Tests of spelling variant grouping. All words and misspellings are synthetic test data."""

import random
import re
from collections import Counter
from itertools import permutations
from os.path import commonprefix

import pytest

from reelmart.llm import spelling
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import values


def one_edit_apart(first: str, second: str) -> bool:
    prefix_length = len(commonprefix([first, second]))
    a = first[prefix_length:]
    b = second[prefix_length:]
    return first != second and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def reference_variants(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    parents = {}
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        if best is not None and counts[best] >= 2 * counts[word]:
            parents[word] = best

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def counted(spark, rows):
    return spark.createDataFrame(list(rows), "word string, n long").coalesce(2)


@pytest.mark.parametrize("crowd", [3, 10_000])
def test_dense_vocabulary_matches_brute_force_regardless_of_bucket_splitting(
    spark, crowd
):
    rng = random.Random(1)
    letters = "abcéÀ\U0001d49c"
    words = {"".join(rng.choices(letters, k=rng.randint(0, 6))) for _ in range(900)}
    words |= {"stem" + "".join(suffix) for suffix in permutations("aabcd")} | {
        "stemabcd"
    }
    words |= {"ab" * 2000, "ab" * 2000 + "a", "ab" * 1000 + "bb" + "ab" * 999}
    counts = {word: rng.choice([1, 2, 3, 4, 8, 20, 50]) for word in sorted(words)}

    variants_df = spelling.group_variants(counted(spark, counts.items()), crowd=crowd)

    assert values(variants_df) == reference_variants(counts)


def test_long_variant_chain_resolves_to_single_root(spark):
    counts = {"a" * size: 2**size for size in range(5, 30)}

    variants_df = spelling.group_variants(counted(spark, counts.items()))

    assert set(values(variants_df, "root")) == {("a" * 29,)}


def test_handles_ties_invalid_rows_and_conflicting_columns(spark):
    rows = [("harbor", 4), ("harbor", 6), ("harber", 10), ("harbr", 5), ("harbur", 6)]
    dirty_df = counted(spark, [*rows, (None, 9), ("harbir", None), ("harbar", 0)])

    variants_df = spelling.group_variants(
        dirty_df.selectExpr("*", "1 AS form", "2 AS row")
    )

    assert values(variants_df) == [
        ("harber", None, "harber", 10, 3, None),
        ("harbor", None, "harbor", 10, 3, None),
        ("harbr", "harber", "harber", 5, 3, 10),
        ("harbur", None, "harbur", 6, 3, None),
    ]
    assert spelling.group_variants(dirty_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="dominance"):
        spelling.group_variants(dirty_df, dominance=1)


def test_vocabulary_counts_every_word_occurrence(spark):
    texts = [
        *EDGE_CASE_TEXTS * 3,
        "Éclair ÉCLAIR éclair, l'Éclair",
        "four " * 9 + "x×y÷z " * 50_000,
    ]
    words = (word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = Counter(word.encode().lower().decode() for word in words)
    docs_df = documents(spark, texts).selectExpr("*", "'own' AS word", "0 AS n")

    vocabulary_df = spelling.build_vocabulary(spelling.extract_words(docs_df))

    assert values(vocabulary_df) == sorted(
        (w, n) for w, n in counts.items() if len(w) >= 5 and n >= 3
    )
    assert ("Éclair", 3) in values(vocabulary_df)
