"""The normalised schema of the operational database, and the extracts derived from it.

The database stores cities, countries, languages and categories in lookup tables. Their names are
denormalised into the extracts so that downstream jobs can avoid those joins.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    collect_set,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructField, StructType

from reelmart.sources.extracts import Source
from reelmart.sources.literals import empty_dataframe
from reelmart.sources.schemas import (
    ID,
    INTEGER,
    TIMESTAMP,
    SOURCE_SCHEMAS,
    TEXT,
    columns,
)
from reelmart.sources.scratch import materialize

# Extracts that are direct copies of a database table, mapped to that table's name.
UNCHANGED_TABLES = {
    "stores": "store",
    "customers": "customer",
    "actors": "actor",
    "film_actors": "film_actor",
    "inventory": "inventory",
    "rentals": "rental",
    "payments": "payment",
}


def _derive_schema(extract: str, **overrides: StructField | None) -> StructType:
    """Return an extract's schema with the given fields replaced, or dropped if set to None."""
    fields = (overrides.get(field.name, field) for field in SOURCE_SCHEMAS[extract])
    return StructType([field for field in fields if field is not None])


DATABASE_SCHEMAS = {
    **{table: SOURCE_SCHEMAS[extract] for extract, table in UNCHANGED_TABLES.items()},
    "country": columns(country_id=ID, country=TEXT, last_update=TIMESTAMP),
    "city": columns(city_id=ID, city=TEXT, country_id=ID, last_update=TIMESTAMP),
    "address": _derive_schema(
        "addresses", city=StructField("city_id", ID), country=None
    ),
    "staff": _derive_schema("staff", password_hash=StructField("password", TEXT)),
    "language": columns(language_id=ID, name=TEXT, last_update=TIMESTAMP),
    "category": columns(category_id=ID, name=TEXT, last_update=TIMESTAMP),
    "film_category": columns(film_id=ID, category_id=ID, last_update=TIMESTAMP),
    "film": _derive_schema(
        "films",
        language_name=StructField("language_id", ID),
        original_language_name=StructField("original_language_id", ID),
        length_minutes=StructField("length", INTEGER),
        categories=None,
    ),
}


def denormalise_source(
    spark: SparkSession, read_table: Callable[[str], DataFrame]
) -> tuple[Source, dict[str, DataFrame]]:
    """Denormalise the tables loaded by ``read_table``, returning the extracts and orphaned rows.

    Rows with a failed lookup are quarantined under their database table's name, with their original
    columns and a ``reason``. The database has no change history, so the customer history and film
    changes extracts are empty.
    """
    validated_dfs = {
        "address": _denormalise_addresses(read_table),
        "film_category": _denormalise_film_categories(read_table),
    }
    validated_dfs = {table: materialize(df) for table, df in validated_dfs.items()}
    is_valid = isnull("reason")
    validated_dfs["film"] = materialize(
        _films(read_table, validated_dfs["film_category"].where(is_valid))
    )
    derived_extracts = {
        "addresses": validated_dfs["address"].where(is_valid),
        "films": validated_dfs["film"]
        .where(is_valid)
        .withColumnRenamed("length", "length_minutes"),
        "staff": read_table("staff").withColumnRenamed("password", "password_hash"),
    }

    def read_extract(name: str) -> DataFrame:
        if name in UNCHANGED_TABLES:
            return read_table(UNCHANGED_TABLES[name])
        if name in derived_extracts:
            return derived_extracts[name].select(SOURCE_SCHEMAS[name].names)
        return empty_dataframe(spark, SOURCE_SCHEMAS[name])

    orphans = {
        table: df.where(~is_valid).select(*DATABASE_SCHEMAS[table].names, "reason")
        for table, df in validated_dfs.items()
    }
    return Source(spark, read_extract), orphans


def _denormalise_addresses(read_table: Callable[[str], DataFrame]) -> DataFrame:
    cities_df = read_table("city").join(read_table("country"), "country_id", "left")
    reason = when(isnull("city"), "unknown_city").when(
        isnull("country"), "unknown_country"
    )
    addresses_df = read_table("address").join(
        cities_df.select("city_id", "city", "country"), "city_id", "left"
    )
    return addresses_df.withColumn("reason", reason)


def _denormalise_film_categories(read_table: Callable[[str], DataFrame]) -> DataFrame:
    films_df = read_table("film").select("film_id", lit(True).alias("has_film"))
    reason = when(isnull("has_film"), "unknown_film").when(
        isnull("name"), "unknown_category"
    )
    return (
        read_table("film_category")
        .join(
            read_table("category").select("category_id", "name"), "category_id", "left"
        )
        .join(films_df, "film_id", "left")
        .withColumn("reason", reason)
    )


def _films(
    read_table: Callable[[str], DataFrame], film_categories_df: DataFrame
) -> DataFrame:
    languages_df = read_table("language").select("language_id", "name")
    category_names = array_sort(collect_set("name")).alias("names")
    original_languages_df = languages_df.toDF(
        "original_language_id", "original_language_name"
    )
    has_unknown_original_language = isnotnull("original_language_id") & isnull(
        "original_language_name"
    )
    reason = when(isnull("language_name"), "unknown_language")
    return (
        read_table("film")
        .join(
            film_categories_df.groupBy("film_id").agg(category_names), "film_id", "left"
        )
        .join(languages_df.toDF("language_id", "language_name"), "language_id", "left")
        .join(original_languages_df, "original_language_id", "left")
        .withColumn("categories", coalesce("names", array()))
        .withColumn(
            "reason",
            reason.when(has_unknown_original_language, "unknown_original_language"),
        )
    )
