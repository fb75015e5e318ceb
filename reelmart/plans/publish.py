"""Publish the dashboard's six API responses as JSON Lines, one directory per endpoint.

List endpoints have one line per row. The others are a single nested document, built only from
aggregates by month, category or country.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    first,
    flatten,
    inline,
    lit,
    struct,
    transform,
)

from reelmart.analytics import countries, late_fees, measures, occupancy, revenue
from reelmart.concurrency import run_concurrently
from reelmart.functions.money import TOTAL_TYPE, or_zero
from reelmart.operators.summaries import ordered_list
from reelmart.plans.refresh import MaterialisedReports
from reelmart.plans.rollups import Rollups
from reelmart.settings import REPORT_YEAR
from reelmart.sources.commits import VersionedOutput
from reelmart.sources.scratch import checkpoint
from reelmart.warehouse.star import StarSchema
from reelmart.warehouse.storage import Warehouse

# Per endpoint: the array field holding its records (None if each line is a record), and the
# measure that is summed as a control total.
_CONTROL_TOTAL_FIELDS = {
    "kpis": (None, "total_revenue"),
    "revenue-monthly": ("data", "total"),
    "top-late-fees": (None, "total_late_fees"),
    "country-category": ("data", "total_revenue"),
    "occupancy": (None, "never_rented"),
    "revenue-by-country": (None, "total_revenue"),
}


def publish_responses(
    star: StarSchema, output_dir: str, year: int = REPORT_YEAR
) -> None:
    """Build all responses from one warehouse snapshot and publish them atomically."""
    builders = {
        "kpis": partial(measures.headline_figures, star),
        "revenue-monthly": partial(_revenue_monthly, star, year),
        "top-late-fees": partial(_top_late_fees, star),
        "country-category": lambda: _country_category(countries.category_cells(star)),
        "occupancy": partial(_occupancy, star),
        "revenue-by-country": lambda: _revenue_by_country(countries.revenue(star)),
    }
    _publish(star.fact_rental.sparkSession, builders, output_dir)


def publish_incremental(
    warehouse: Warehouse, output_dir: str, year: int = REPORT_YEAR
) -> None:
    """Publish the same output as ``publish_responses`` from incrementally refreshed aggregates."""
    # Open all tables up front to pin the snapshot that both refreshes read.
    warehouse.star()
    reports = MaterialisedReports(warehouse)
    rollups = Rollups(warehouse)
    run_concurrently(warehouse.spark, [reports.refresh, rollups.refresh])
    builders = {
        "kpis": reports.headline_figures,
        "revenue-monthly": lambda: _revenue_monthly(rollups.by_day(), year),
        "top-late-fees": lambda: _top_late_fees(rollups.by_stock()),
        "country-category": lambda: _country_category(reports.category_cells()),
        "occupancy": lambda: _occupancy(rollups.by_stock()),
        "revenue-by-country": lambda: _revenue_by_country(reports.country_revenue()),
    }
    _publish(warehouse.spark, builders, output_dir)


def control_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published responses and return each endpoint's record count and control total."""
    version_dir = VersionedOutput(spark, output_dir).current()
    totals = []
    for endpoint, (array_field, measure) in _CONTROL_TOTAL_FIELDS.items():
        schema = (
            f"{array_field} array<struct<{measure}:{TOTAL_TYPE}>>"
            if array_field
            else f"{measure} {TOTAL_TYPE}"
        )
        response_df = spark.read.json(
            f"{version_dir}/{endpoint}", schema, mode="FAILFAST"
        )
        records = (
            response_df.select(inline(array_field)) if array_field else response_df
        )
        totals.append(
            records.agg(
                lit(endpoint).alias("endpoint"),
                count("*").alias("records"),
                or_zero(F.sum(measure)).alias("control_total"),
            )
        )
    return reduce(DataFrame.union, totals)


def _publish(
    spark: SparkSession, builders: dict[str, Callable[[], DataFrame]], path: str
) -> None:
    def write_response(endpoint: str) -> None:
        builders[endpoint]().write.json(
            f"{version_dir}/{endpoint}", ignoreNullFields=False
        )

    with VersionedOutput(spark, path).publish() as version_dir:
        run_concurrently(
            spark, [partial(write_response, endpoint) for endpoint in builders]
        )


def _revenue_monthly(star: StarSchema, year: int) -> DataFrame:
    months = revenue.build_month_table(
        revenue.aggregate_monthly_by_category(star, year)
    )
    categories = coalesce(first("revenues.category"), array())
    return months.agg(
        _as_list(months, "month").alias("data"), categories.alias("categories")
    )


def _top_late_fees(star: StarSchema) -> DataFrame:
    return late_fees.get_top_films(star).orderBy("store_id", "rnk", "title", "film_id")


def _country_category(category_cells: DataFrame) -> DataFrame:
    summary = countries.get_top_categories(category_cells)
    cells = transform(
        "all_categories", lambda cell: cell.withField("country", col("country"))
    )
    return summary.agg(
        flatten(ordered_list(cells, "country")).alias("data"),
        _as_list(summary, "country").alias("summary"),
    )


def _occupancy(star: StarSchema) -> DataFrame:
    entries = checkpoint(
        occupancy.compute_all_time_occupancy(star).drop("last_rental_date", "status")
    )
    counts = occupancy.count_entries_by_category(entries)
    array_fields = {
        "never_films": occupancy.list_unrented_entries(entries),
        "by_category": occupancy.rank_categories_by_unrented_share(counts),
    }
    return occupancy.summary(counts).withColumns(
        {
            field: df.agg(_as_list(df, "pos")).scalar()
            for field, df in array_fields.items()
        }
    )


def _revenue_by_country(country_revenue: DataFrame) -> DataFrame:
    return country_revenue.orderBy(desc("total_revenue"), "country")


def _as_list(df: DataFrame, sort_column: str) -> Column:
    return ordered_list(struct(*df.columns), sort_column)
