"""Keyword search in titles and descriptions: whole-word, case-insensitive and accent-sensitive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_set,
    concat_ws,
    contains,
    count,
    exists,
    explode,
    lit,
    log10,
    lower,
    size,
)

from reelmart.functions.text import words
from reelmart.sources.scratch import materialize


def matches(films: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return films containing any of the terms, with the number of distinct terms matched."""
    matched_terms = size(collect_set("term")).alias("matched_terms")
    return (
        _find_term_occurrences(films, terms)
        .groupBy("film_id", "title")
        .agg(matched_terms)
    )


def score_relevance(films: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Score matching films. Each occurrence adds log10(total films / films with the term) ** 2."""
    term_frequencies = materialize(
        _find_term_occurrences(films, terms).groupBy("film_id", "title", "term").count()
    )
    doc_frequencies = term_frequencies.groupBy("term").agg(
        count("*").alias("films_with_term")
    )
    idf = log10(films.agg(count("*")).scalar() / col("films_with_term"))
    return (
        term_frequencies.join(broadcast(doc_frequencies), "term")
        .groupBy("film_id", "title")
        .agg(F.sum(col("count") * idf**2).alias("score"))
    )


def _find_term_occurrences(films: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per term occurrence. Only texts with a substring match are tokenised."""
    text = concat_ws(" ", "title", "description")
    lowercase_terms = array(*(lower(lit(term)) for term in terms)).cast("array<string>")
    return (
        films.where(exists(lowercase_terms, lambda term: contains(lower(text), term)))
        .select("film_id", "title", explode(words(text)).alias("term"))
        .where(array_contains(lowercase_terms, col("term")))
    )
