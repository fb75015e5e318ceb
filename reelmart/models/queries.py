"""Entry points that train and apply each model on a directory of extracts.

Each writes its model and evaluation report under ``output_dir``, or to a new scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.models import churn, forecast, late_returns, recommendations, tastes
from reelmart.settings import AS_OF
from reelmart.sources.extracts import read_extracts
from reelmart.sources.scratch import resolve_output_path

CUT_OFF = date(2006, 7, 1)
FIRST_FORECAST_WEEK = date(2006, 11, 6)


def late_return_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cut_off: date = CUT_OFF,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the late-return probability and actual outcome of rentals on or after the cut-off."""
    path = resolve_output_path(spark, output_dir, "late_returns")
    return late_returns.predict(read_extracts(spark, source_dir), cut_off, as_of, path)


def customer_churn_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Return the churn probability and actual outcome for each recently active customer."""
    path = resolve_output_path(spark, output_dir, "churn")
    return churn.predict(read_extracts(spark, source_dir), cut_off, path)


def film_recommendations(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cut_off: date = CUT_OFF,
) -> DataFrame:
    """Recommend ten films per customer that their home store stocks and they have not rented."""
    path = resolve_output_path(spark, output_dir, "recommendations")
    return recommendations.recommend(read_extracts(spark, source_dir), cut_off, path)


def customer_taste_clusters(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster frequent customers by the category distribution of their rentals."""
    path = resolve_output_path(spark, output_dir, "tastes")
    return tastes.cluster_customers(read_extracts(spark, source_dir), path)


def store_revenue_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_week: date = FIRST_FORECAST_WEEK,
) -> DataFrame:
    """Return each store's forecast and actual revenue for the eight weeks from ``first_week``."""
    path = resolve_output_path(spark, output_dir, "store_forecast")
    return forecast.forecast(read_extracts(spark, source_dir), first_week, path)
