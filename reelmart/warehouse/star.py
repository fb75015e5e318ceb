"""A snapshot of the star schema for analytics queries."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelmart.settings import AS_OF, CALENDAR, RULES, DateRange, BusinessRules
from reelmart.sources.entities import stores_with_manager
from reelmart.sources.extracts import Source
from reelmart.warehouse.dimensions import (
    build_date_dimension,
    build_customer_snapshot,
    build_film_dimension,
)
from reelmart.warehouse.facts import build_source_lookups, aggregate_facts_by_rental


class StarSchema(NamedTuple):
    """The five tables of the star schema, in load order."""

    dim_date: DataFrame
    dim_film: DataFrame
    dim_customer: DataFrame
    dim_store: DataFrame
    fact_rental: DataFrame


def build_lazy_star(
    source: Source,
    as_of: date = AS_OF,
    calendar: DateRange = CALENDAR,
    rules: BusinessRules = RULES,
) -> StarSchema:
    """Build the equivalent of an initial load as lazy DataFrames over the source.

    Ad hoc queries read only the columns and years they need. Facts are aggregated to one row per
    rental, so count them by summing ``count_rental``. The only surrogate key is ``customer_key``,
    which equals ``customer_id`` because each customer has a single version.
    """
    version_columns = {"customer_key": col("customer_id"), "is_current": lit(True)}
    return StarSchema(
        dim_date=build_date_dimension(source.spark, calendar),
        dim_film=build_film_dimension(source.films),
        dim_customer=build_customer_snapshot(source, rules).withColumns(
            version_columns
        ),
        dim_store=stores_with_manager(source),
        fact_rental=aggregate_facts_by_rental(
            source, build_source_lookups(source), as_of, rules
        ),
    )
