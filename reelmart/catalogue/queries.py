"""Entry points for the catalogue jobs, which read from a directory of extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelmart.catalogue import cascade, feed, listings, mirror, search
from reelmart.catalogue.edits import Catalogue
from reelmart.catalogue.text_index import TextIndex
from reelmart.quality.screening import write_validated_rows
from reelmart.sources.commits import VersionedOutput
from reelmart.sources.extracts import Source, land_extract, read_extracts
from reelmart.sources.scratch import resolve_output_path

SEARCH_TERMS = ("harbor", "émigré", "carousel")
SEARCH_PHRASES = (
    "near the harbor",
    "the café",
    "Lantern-lit cut",
    "Part II",
    "carousel",
)


def film_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """List films by category, with each film's cast as a comma-separated string."""
    return listings.list_films_with_cast(read_extracts(spark, source_dir))


def film_list_proper_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """List films by category, with actor names in proper case for display."""
    return listings.list_films_with_cast(read_extracts(spark, source_dir), recase=True)


def actor_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each actor's films, grouped by category, as a single string."""
    return listings.build_filmographies(read_extracts(spark, source_dir))


def film_text_sync(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending catalogue edits to the film text mirror and return its rows."""
    source = read_extracts(spark, source_dir)
    table = mirror.open_mirror(
        spark, resolve_output_path(spark, output_dir, "film_text"), source.films
    )
    mirror.apply_changes(table, source.film_changes)
    return table.read()


def film_text_search(
    spark: SparkSession, source_dir: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Return films whose title or description contains any of the terms."""
    return search.matches(read_extracts(spark, source_dir).films, terms)


def film_search_relevance(
    spark: SparkSession, source_dir: str, terms: Sequence[str] = SEARCH_TERMS
) -> DataFrame:
    """Return matching films with a TF-IDF score that gives rare terms more weight."""
    return search.score_relevance(read_extracts(spark, source_dir).films, terms)


def film_phrase_search(
    spark: SparkSession,
    source_dir: str,
    phrases: Sequence[str] = SEARCH_PHRASES,
    output_dir: str | None = None,
) -> DataFrame:
    """Index the catalogue and search for phrases before and after applying pending edits."""
    source = read_extracts(spark, source_dir)
    index = TextIndex(spark, resolve_output_path(spark, output_dir, "text_index"))
    index.build(source.films)
    matches_before = index.search(phrases).select(lit("before").alias("stage"), "*")
    index.update(source.film_changes)
    return matches_before.union(index.search(phrases).select(lit("after"), "*"))


def film_keyword_ranking(
    spark: SparkSession,
    source_dir: str,
    optional: Sequence[str] = ("émigré", "carousel"),
    required: Sequence[str] = ("Harbor*",),
    excluded: Sequence[str] = ("café",),
    output_dir: str | None = None,
) -> DataFrame:
    """Apply pending edits to the index, then rank films by keyword and prefix from it alone."""
    source = read_extracts(spark, source_dir)
    index = TextIndex(spark, resolve_output_path(spark, output_dir, "text_index"))
    if not index.exists():
        index.build(source.films)
    index.update(source.film_changes)
    return index.rank(optional, required, excluded)


def catalogue_edit_apply(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the pending edits into the stored catalogue, and return its films."""
    source = read_extracts(spark, source_dir)
    catalogue = Catalogue(spark, resolve_output_path(spark, output_dir, "catalogue"))
    catalogue.start_from(source.films)
    catalogue.apply(source.film_changes, _get_film_child_tables(source))
    return catalogue.films.read()


def film_feed_conform(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid film submissions, quarantine invalid ones, and return the outcome of each."""
    records = feed.conform(read_extracts(spark, source_dir).film_changes)
    path = resolve_output_path(spark, output_dir, "film_feed")
    written_records = write_validated_rows(
        records, col("reject_reason").isNotNull(), path
    )
    return written_records.select(
        "seq", "film_id", *feed.ATTRIBUTE_FIELDS, "reject_reason"
    )


def film_key_cascade(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cascade film id changes to inventory and cast rows, counting the deletes each row blocks.

    The updated tables and the rejected deletes are published together. Each run recomputes from the
    extracts and replaces the previous output, so no change is applied twice and late-arriving
    changes are applied in ``seq`` order.
    """
    source = read_extracts(spark, source_dir)
    tables, rejected_deletes = cascade.cascade_changes(
        source.film_changes, _get_film_child_tables(source)
    )
    with VersionedOutput(
        spark, resolve_output_path(spark, output_dir, "cascaded")
    ).publish() as version_dir:
        land_extract(rejected_deletes, version_dir, "refused_deletes")
        written_tables = {
            name: land_extract(df, version_dir, name) for name, df in tables.items()
        }
    output_cols = ("original_film_id", "film_id", "renumberings", "refused_deletes")
    inventory, film_actors = (
        df.select(lit(name).alias("table_name"), df[0].alias("row_id"), *output_cols)
        for name, df in written_tables.items()
    )
    return inventory.union(film_actors)


def _get_film_child_tables(source: Source) -> dict[str, DataFrame]:
    return {"inventory": source.inventory, "film_actors": source.film_actors}
