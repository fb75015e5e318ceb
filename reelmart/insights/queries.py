"""Entry points for running the insights queries against an extracts directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.insights import casts, customers, estimates, visits
from reelmart.sources.extracts import read_extracts
from reelmart.sources.scratch import resolve_output_path
from reelmart.sources.tables import store
from reelmart.warehouse.star import build_lazy_star


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention rates for customer cohorts defined by first rental month."""
    return customers.compute_cohort_retention(read_extracts(spark, source_dir))


def customer_households(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each account to a household based on shared addresses, emails and phone numbers."""
    return customers.resolve_households(read_extracts(spark, source_dir))


def films_rented_together(
    spark: SparkSession, source_dir: str, min_visits: int = visits.MIN_SHARED_VISITS
) -> DataFrame:
    """Find pairs of films rented together in at least ``min_visits`` visits."""
    return visits.find_co_rented_pairs(
        visits.build_visit_films(read_extracts(spark, source_dir)), min_visits
    )


def film_follow_on_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each film's PageRank over transitions between consecutive store visits."""
    return visits.compute_next_visit_pagerank(
        visits.build_visit_films(read_extracts(spark, source_dir))
    )


def actor_separation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the most credited actor."""
    return casts.compute_degrees_of_separation(read_extracts(spark, source_dir))


def approx_active_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches of paying customers and estimate distinct counts per period."""
    sketches = estimates.customer_sketches(
        build_lazy_star(read_extracts(spark, source_dir))
    )
    stored_sketches = store(
        sketches, resolve_output_path(spark, output_dir, "customer_sketches")
    )
    return estimates.active_customers(stored_sketches)


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate quantiles of actual rental duration by category and allowed days."""
    return estimates.estimate_duration_quantiles(read_extracts(spark, source_dir))


def approx_popular_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each year's heavy-hitter films by share of rentals."""
    return estimates.find_heavy_hitter_films(read_extracts(spark, source_dir))
