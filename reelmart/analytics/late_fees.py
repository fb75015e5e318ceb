"""Late fees by store and film."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from reelmart.analytics.measures import nb_rentals, total_late_fees
from reelmart.functions.text import truncate_label
from reelmart.operators.ordering import rank_within
from reelmart.warehouse.star import StarSchema

TOP_RANKS = 5
LABEL_LENGTH = 18


def aggregate_fees_by_film(facts: DataFrame) -> DataFrame:
    """Aggregate late fees and rentals by store and film. Films that share a title are not merged."""
    return facts.groupBy("store_id", "film_id", "category").agg(
        total_late_fees(), nb_rentals()
    )


def rank_films_by_store(star: StarSchema, fees: DataFrame) -> DataFrame:
    """Rank the output of ``aggregate_fees_by_film`` by late fees within each store."""
    return _add_film_and_store_details(
        rank_within(fees, ["store_id"], "total_late_fees", "rnk"), star
    )


def get_top_films(star: StarSchema, ranks: int = TOP_RANKS) -> DataFrame:
    """Return each store's top films by late fees, including ties. Only late rentals are counted."""
    fees = aggregate_fees_by_film(star.fact_rental.where(col("late_fee") > 0))
    # Spark pushes the rank limit below the shuffle, so only a large store's top rows are shuffled.
    rank = F.rank().over(
        Window.partitionBy("store_id").orderBy(desc("total_late_fees"))
    )
    return _add_film_and_store_details(
        fees.withColumn("rnk", rank).where(col("rnk") <= ranks), star
    )


def build_store_pages(top_films: DataFrame) -> DataFrame:
    """Add per-store row numbers, labels and a default-store flag to ``get_top_films`` output."""
    store_window = Window.partitionBy("store_id").orderBy(
        desc("total_late_fees"), "title", "film_id"
    )
    return top_films.drop("rnk").withColumns(
        {
            "pos": row_number().over(store_window).cast("bigint"),
            "label": truncate_label(col("title"), LABEL_LENGTH),
            "is_default_store": col("store_id")
            == top_films.agg(F.min("store_id")).scalar(),
        }
    )


def get_stores_with_fees(star: StarSchema) -> DataFrame:
    """Return the stores with at least one late rental, for selection on the late-fee page."""
    store_ids = (
        star.fact_rental.where(col("late_fee") > 0).select("store_id").distinct()
    )
    return _get_store_labels(star).join(store_ids, "store_id")


def _get_store_labels(star: StarSchema) -> DataFrame:
    return star.dim_store.select(
        "store_id", col("city").alias("store_city"), "manager_name"
    )


def _add_film_and_store_details(ranked: DataFrame, star: StarSchema) -> DataFrame:
    with_titles = ranked.join(star.dim_film, ["film_id", "category"])
    return with_titles.join(_get_store_labels(star), "store_id").select(
        "store_id",
        "store_city",
        "manager_name",
        "film_id",
        "title",
        "category",
        "total_late_fees",
        "nb_rentals",
        col("rnk").cast("bigint"),
    )
