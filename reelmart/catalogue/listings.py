"""Aggregate each film's cast and each actor's filmography into a delimited string.

A cast or filmography is a single output value, so it must be collected into one row. Values are
first sorted in prefix buckets to spread the work across tasks, and the wide film columns are joined
only after aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    left,
    lit,
    sort_array,
    struct,
)

from reelmart.functions.rentals import explode_categories
from reelmart.functions.text import capitalised, full_name
from reelmart.sources.extracts import Source

_SECTION_PREFIX_LENGTH = 6


def list_films_with_cast(source: Source, recase: bool = False) -> DataFrame:
    """Return one row per film and category, for films with at least one known actor.

    ``recase`` converts actor names to proper case.
    """
    actor_name = (
        full_name(capitalised("first_name"), capitalised("last_name"))
        if recase
        else full_name()
    )
    actor_names = source.actors.select("actor_id", actor_name.alias("actors"))
    casts = _aggregate_sorted_strings(
        source.film_actors.join(actor_names, "actor_id"), ["film_id"], "actors"
    )
    return source.films.join(casts, "film_id").select(
        col("film_id").alias("fid"),
        "title",
        "description",
        explode_categories(),
        col("rental_rate").alias("price"),
        col("length_minutes").alias("length"),
        "rating",
        "actors",
    )


def build_filmographies(source: Source) -> DataFrame:
    """Return every actor with titles by category, e.g. ``Caper: A, B; Noir: B``, or null if none."""
    titles = source.film_actors.join(source.films, "film_id").select(
        "actor_id", explode_categories(), "title"
    )
    category_titles = concat("category", lit(": "), "title")
    filmographies = (
        _aggregate_sorted_strings(titles, ["actor_id", "category"], "title")
        .groupBy("actor_id")
        .agg(_concat_in_order(category_titles, "category", "; ").alias("film_info"))
    )
    return source.actors.join(filmographies, "actor_id", "left").drop("last_update")


def _aggregate_sorted_strings(
    df: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Aggregate ``text_col`` into a sorted, comma-separated string per group, keeping duplicates.

    Values are bucketed by prefix and sorted within each bucket. Prefix order matches value order,
    so the final aggregation only concatenates presorted buckets.
    """
    buckets = df.groupBy(
        *group_cols, left(text_col, lit(_SECTION_PREFIX_LENGTH)).alias("section")
    ).agg(array_join(sort_array(collect_list(text_col)), ", ").alias(text_col))
    return buckets.groupBy(*group_cols).agg(
        _concat_in_order(col(text_col), "section", ", ").alias(text_col)
    )


def _concat_in_order(text: Column, order_col: str, separator: str) -> Column:
    entries = sort_array(collect_list(struct(order_col, text.alias("text"))))
    return array_join(entries.getField("text"), separator)
