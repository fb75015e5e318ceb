"""Group a corpus's spelling variants at edit distance 1 under their more frequent spellings.

A word's letters form a multiset, encoded as a binary vector with one dimension per letter and
occurrence number. A single edit changes at most two dimensions. As in PartEnum (Arasu et al.,
"Efficient Exact Set-Similarity Joins", 2006), the dimensions are partitioned, and each way of
omitting two parts gives a signature. Words one edit apart always share a signature, so an equi-join
has no false negatives.

Multisets ignore letter order, and a large vocabulary has many near anagrams. A single edit leaves
one half of a word unchanged, so the join key combines a signature with either half of the word.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    inline,
    isnotnull,
    left,
    levenshtein,
    lit,
    nvl2,
    pmod,
    regexp_extract_all,
    right,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.llm.columns import ascii_lower, text_or_empty
from reelmart.operators.joins import join_salted, join_summary
from reelmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releasing_steps,
)

_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

_PARTS = range(4)
# The parts included in each signature. A substitution can change two parts. An insertion changes
# only one, so the longer word needs just two signatures with disjoint parts.
_INTACT_PARTS_AFTER_SUBSTITUTION = tuple(combinations(_PARTS, len(_PARTS) - 2))
_INTACT_PARTS_AFTER_INSERTION = ((0, 1), (2, 3))


def extract_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of Latin-1 letters, lowercasing A to Z.

    A null or empty text yields no words. Rows are not deduplicated, and other columns are
    ignored.
    """
    matches = regexp_extract_all(text_or_empty(text), lit(_WORD_PATTERN), 0)
    words = docs.select("doc_id", explode(matches).alias("word"))
    return words.withColumn("word", ascii_lower(col("word")))


def build_vocabulary(
    words: DataFrame, shortest: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each distinct ``word`` that meets the length and count minimums, with count ``n``."""
    counts = (
        words.where(F.length("word") >= shortest)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.where(col("n") >= min_count)


@releasing_steps
def group_variants(words: DataFrame, dominance: int = 2, crowd: int = 256) -> DataFrame:
    """Map each word from ``build_vocabulary`` to its canonical spelling.

    Returns only ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. ``n_near`` counts
    the word's neighbours: words that differ by exactly one inserted, deleted or substituted code
    point. ``form`` is the most frequent neighbour, with ties broken by code point order, provided
    that it is at least ``dominance`` times as frequent; otherwise ``form`` and ``form_n`` are null.
    ``root`` is found by following ``form`` transitively, and is the word itself if it has no form.

    Rows with a null word or without a positive ``n`` are ignored, counts of duplicate words are
    summed, and empty input returns no rows. See ``find_single_edit_pairs`` for ``crowd``.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or words could be each other's form"
        )
    valid_words = words.select("word", "n").where(isnotnull("word") & (col("n") > 0))
    word_counts = materialize(valid_words.groupBy("word").agg(F.sum("n").alias("n")))

    def build_edge(src: str, dst: str) -> Column:
        neighbour = struct(
            (-col(f"{dst}.n")).alias("rank"), col(f"{dst}.word").alias("form")
        )
        return struct(col(f"{src}.word").alias("word"), neighbour.alias("rival"))

    neighbour_stats = (
        find_single_edit_pairs(word_counts, crowd)
        .select(inline(array(build_edge("a", "b"), build_edge("b", "a"))))
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min("rival").alias("best"))
    )
    is_variant = -col("best.rank") >= dominance * col("n")
    word_forms = materialize(
        word_counts.join(neighbour_stats, "word", "left").select(
            "word",
            when(is_variant, col("best.form")).alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            when(is_variant, -col("best.rank")).alias("form_n"),
        )
    )
    root = coalesce("root", "word").alias("root")
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_single_edit_pairs(words: DataFrame, crowd: int = 256) -> DataFrame:
    """Return row structs ``a`` and ``b`` for each pair at edit distance 1, with a.word < b.word.

    A signature shared by more than ``crowd`` words is treated as a hot key. Its words are further
    partitioned by their single-character deletion variants, which still misses no matching pairs.
    """
    signatures = _with_signatures(words.select(struct("*").alias("row"), "word"))
    hot_keys = materialize(
        signatures.groupBy("signature").count().where(col("count") > crowd)
    )
    signature = col("signature")
    word = col("row.word")
    deletion_keys = transform(
        sequence(lit(0), F.length(word)),
        lambda idx: xxhash64(signature, concat(left(word, idx), substr(word, idx + 2))),
    )
    keys = nvl2(col("count"), array_distinct(deletion_keys), array(signature))
    keyed = join_summary(signatures, hot_keys, ["signature"], "left").select(
        "row", explode(keys)
    )
    word_a, word_b = col("a.word"), col("b.word")
    return (
        keyed.toDF("a", "key")
        .join(keyed.toDF("b", "key").hint("merge"), "key")
        .where((word_a < word_b) & (levenshtein(word_a, word_b, 1) == 1))
        .select("a", "b")
        .distinct()
    )


def _with_signatures(words: DataFrame) -> DataFrame:
    """Emit each ``row`` once per ``signature`` that it could share with a word one edit away."""

    def hash_part(index: int) -> Column:
        dimensions = F.filter("ones", lambda dim: pmod(dim, lit(len(_PARTS))) == index)
        return xxhash64(lit(index), dimensions).alias(f"part_{index}")

    def build_signatures(
        shorter_length: Column, part_combinations: tuple
    ) -> list[Column]:
        midpoint = shiftright(shorter_length, 1)
        halves = (left("word", midpoint), right("word", shorter_length - midpoint))
        return [
            xxhash64(
                *(f"part_{index}" for index in parts), shorter_length, lit(side), half
            )
            for parts in part_combinations
            for side, half in enumerate(halves)
        ]

    length = F.length("word")
    signatures = build_signatures(
        length, _INTACT_PARTS_AFTER_SUBSTITUTION
    ) + build_signatures(length - 1, _INTACT_PARTS_AFTER_INSERTION)
    return (
        words.withColumn("ones", _nonzero_dimensions(col("word")))
        .select("row", "word", *map(hash_part, _PARTS))
        .select("row", explode(array(*signatures)).alias("signature"))
    )


def _nonzero_dimensions(word: Column) -> Column:
    """Return the nonzero dimensions of a word's vector as hashes of (letter, occurrence number)."""

    def hash_occurrences(letter_run: Column) -> Column:
        occurrences = sequence(lit(1), F.length(letter_run))
        return transform(
            occurrences, lambda n: xxhash64(substring(letter_run, 1, 1), n)
        )

    sorted_letters = array_join(sort_array(split(word, "")), "")
    letter_runs = regexp_extract_all(sorted_letters, lit(r"(?s)(.)\1*+"), 0)
    return flatten(transform(letter_runs, hash_occurrences))


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve each variant's ``root`` by pointer jumping, doubling the hops on every iteration."""
    roots = word_forms.where(isnotnull("form")).select(
        "word", col("form").alias("root")
    )
    changed = True
    while changed:
        joined = join_salted(
            roots, roots.toDF("root", "further"), ["root"], "word", "left"
        )
        joined, changed = materialize_with_metrics(joined, count("further"))
        roots = joined.select("word", coalesce("further", "root").alias("root"))
    return roots
