"""Market basket analysis and film transitions between customer visits.

A visit is keyed by customer, store and day. It contains the distinct films rented, paid or not.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, last, to_date, unix_date

from reelmart.operators.joins import HotKeys, join_summary
from reelmart.operators.pagerank import pagerank
from reelmart.operators.pairs import frequent_pairs
from reelmart.sources.entities import copies_with_film
from reelmart.sources.extracts import Source
from reelmart.sources.scratch import materialize

MIN_SHARED_VISITS = 3

_VISIT_KEY = ("customer_id", "store_id", "day")


def build_visit_films(source: Source) -> DataFrame:
    """Build and materialise a table with one row per visit and film.

    ``visit_id`` is the visit's lowest rental id. ``previous_visit_id`` identifies the customer's
    previous visit to the same store, and ``size`` is the number of films in the visit.
    """
    day = unix_date(to_date("rental_date")).alias("day")
    rentals = (
        source.rentals.select("rental_id", "inventory_id", "customer_id", day)
        .join(copies_with_film(source), "inventory_id")
        .dropna(subset=_VISIT_KEY)
    )
    hot_keys = HotKeys.of(source.rentals, "customer_id").ids
    is_hot_key = col("customer_id").isin(hot_keys)
    visits = _build_visit_films_by_customer(rentals.where(~is_hot_key))
    return materialize(
        visits.unionByName(_build_visit_films_by_visit(rentals.where(is_hot_key)))
        if hot_keys
        else visits
    )


def find_co_rented_pairs(
    visits: DataFrame, min_visits: int = MIN_SHARED_VISITS
) -> DataFrame:
    """Find film pairs that co-occur in at least ``min_visits`` visits and compute their lift."""
    basket_items = visits.withColumnsRenamed({"visit_id": "group", "film_id": "item"})
    pairs = frequent_pairs(basket_items, min_visits).toDF(
        "film_a", "film_b", "visits_together"
    )
    visits_per_film = visits.groupBy("film_id").count()
    for side in "ab":
        counts = visits_per_film.toDF(f"film_{side}", f"visits_{side}")
        pairs = join_summary(pairs, counts, [f"film_{side}"])
    total_visits = visits.agg(count_if(col("rental_id") == col("visit_id"))).scalar()
    expected_count = col("visits_a").cast("double") * col("visits_b") / total_visits
    lift = (col("visits_together") / expected_count).alias("lift")
    return pairs.select(
        "film_a", "film_b", "visits_together", "visits_a", "visits_b", lift
    )


def compute_next_visit_pagerank(visits: DataFrame) -> DataFrame:
    """Compute each film's PageRank, with edges from a visit's films to those of the next visit."""
    dst_nodes = (
        visits.select("previous_visit_id", "film_id").toDF("group", "node").dropna()
    )
    src_nodes = visits.select("visit_id", "film_id").toDF("group", "node")
    return pagerank(src_nodes.select("node").distinct(), src_nodes, dst_nodes).toDF(
        "film_id", "score"
    )


def _build_visit_films_by_customer(rentals: DataFrame) -> DataFrame:
    """Build visit-film rows in a single shuffle by partitioning on customer and store."""
    films = _get_first_rentals(rentals.repartition("customer_id", "store_id"))
    current_visit_window = Window.partitionBy(*_VISIT_KEY)
    prior_visits_window = _visit_window().rangeBetween(Window.unboundedPreceding, -1)
    return (
        films.withColumn("visit_id", F.min("rental_id").over(current_visit_window))
        .withColumn("size", count("*").over(current_visit_window))
        .withColumn("previous_visit_id", last("visit_id").over(prior_visits_window))
        .drop(*_VISIT_KEY)
    )


def _build_visit_films_by_visit(rentals: DataFrame) -> DataFrame:
    """Build visit-film rows for hot keys, aggregating by visit before windowing to limit skew."""
    films = _get_first_rentals(rentals)
    visits = (
        films.groupBy(*_VISIT_KEY)
        .agg(F.min("rental_id").alias("visit_id"), count("*").alias("size"))
        .withColumn("previous_visit_id", lag("visit_id").over(_visit_window()))
    )
    return join_summary(films, visits, _VISIT_KEY).drop(*_VISIT_KEY)


def _get_first_rentals(rentals: DataFrame) -> DataFrame:
    return rentals.groupBy(*_VISIT_KEY, "film_id").agg(
        F.min("rental_id").alias("rental_id")
    )


def _visit_window() -> WindowSpec:
    return Window.partitionBy("customer_id", "store_id").orderBy("day")
