"""Dashboard queries that run directly against a directory of source extracts.

Results match those of a freshly loaded warehouse. To query a stored warehouse instead, pass
``Warehouse.star()`` to the underlying analytics functions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from reelmart.analytics import (
    countries,
    late_fees,
    measures,
    occupancy,
    revenue,
    spellings,
)
from reelmart.settings import CALENDAR, MONTHLY_LOADS, REPORT_YEAR
from reelmart.sources.extracts import read_extracts
from reelmart.sources.scratch import materialize, resolve_output_path
from reelmart.sources.tables import store
from reelmart.warehouse.facts import filter_by_rental_year
from reelmart.warehouse.history import build_monthly_versions
from reelmart.warehouse.star import StarSchema, build_lazy_star


def kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the headline KPIs: revenue, late fees, rentals, customers, films and stores."""
    return measures.headline_figures(_load_star(spark, source_dir))


def revenue_monthly(
    spark: SparkSession, source_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return revenue and rentals by month and film category for ``year``."""
    return revenue_monthly_view(spark, source_dir, year).drop("year", "total_late_fees")


def revenue_monthly_view(
    spark: SparkSession, source_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return revenue, late fees and rentals by month and film category for ``year``."""
    return _load_monthly_revenue(spark, source_dir, year).orderBy("month", "category")


def revenue_monthly_totals(
    spark: SparkSession, source_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return total revenue by month for ``year``."""
    return revenue.compute_monthly_totals(
        _load_monthly_revenue(spark, source_dir, year)
    ).orderBy("month")


def revenue_monthly_pivot(
    spark: SparkSession,
    source_dir: str,
    year: int = REPORT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Return monthly revenue by category for ``year`` and write a copy pivoted on category."""
    month_table = materialize(
        revenue.build_month_table(_load_monthly_revenue(spark, source_dir, year))
    )
    store(
        revenue.pivot_month_table(month_table),
        resolve_output_path(spark, output_dir, "revenue_by_month"),
    )
    return month_table.orderBy("month")


def revenue_monthly_series(
    spark: SparkSession, source_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return a zero-filled monthly revenue series for each category."""
    return revenue.build_chart_series(
        _load_monthly_revenue(spark, source_dir, year)
    ).orderBy("category", "month")


def revenue_rollup(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return revenue, fees and customers at every calendar level, for drill-down."""
    rollup = revenue.build_calendar_rollup(_load_star(spark, source_dir))
    return store(rollup, resolve_output_path(spark, output_dir, "revenue_rollup"))


def revenue_by_segment_at_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue by the customer's loyalty segment as of the rental date."""
    source = read_extracts(spark, source_dir)
    versions = build_monthly_versions(source, *MONTHLY_LOADS)
    return revenue.aggregate_by_segment_at_rental(
        build_lazy_star(source).fact_rental, versions
    )


def late_fee_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all rented films by late fees within each store."""
    star = _load_star(spark, source_dir)
    return late_fees.rank_films_by_store(
        star, materialize(late_fees.aggregate_fees_by_film(star.fact_rental))
    )


def top_late_fees(
    spark: SparkSession, source_dir: str, ranks: int = late_fees.TOP_RANKS
) -> DataFrame:
    """Return the films with the highest late fees in each store."""
    return late_fees.get_top_films(_load_star(spark, source_dir), ranks)


def late_fee_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stores that have late fees, with their city and manager."""
    return late_fees.get_stores_with_fees(_load_star(spark, source_dir))


def store_late_fees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store's top films, numbered and labelled for the late-fee page."""
    return late_fees.build_store_pages(materialize(top_late_fees(spark, source_dir)))


def revenue_by_country(
    spark: SparkSession, source_dir: str, collation: str | None = None
) -> DataFrame:
    """Return revenue, rentals and renting customers by country, highest revenue first.

    Countries are matched exactly unless a ``collation`` such as UNICODE_CI_AI is given.
    """
    star = _load_star(spark, source_dir)
    raw_totals = countries.revenue(star)
    totals = (
        spellings.merge_spelling_variants(raw_totals, star, collation)
        if collation
        else raw_totals
    )
    return totals.orderBy(desc("total_revenue"), "country")


def country_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank countries by revenue and add the average revenue per rental."""
    return countries.rank_by_revenue(countries.revenue(_load_star(spark, source_dir)))


def country_category(
    spark: SparkSession, source_dir: str, collation: str | None = None
) -> DataFrame:
    """Return rentals and revenue by customer country and film category.

    Both keys are matched exactly unless a ``collation`` such as UNICODE_CI_AI is given.
    """
    cells = _load_category_cells(spark, source_dir)
    if collation:
        cells = spellings.merge_spelling_variants(
            cells, _load_star(spark, source_dir), collation
        )
    return cells.orderBy("country", desc("nb_rentals"), "category")


def country_top_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each country's most rented category and its full sorted category breakdown."""
    return countries.get_top_categories(_load_category_cells(spark, source_dir))


def country_favorites(
    spark: SparkSession, source_dir: str, limit: int = countries.MAX_LISTED_COUNTRIES
) -> DataFrame:
    """Return the top category and total revenue of the first ``limit`` countries by name."""
    return countries.list_favourite_categories(
        _load_category_cells(spark, source_dir), limit
    )


def top_countries(
    spark: SparkSession, source_dir: str, top_n: int = countries.MAX_CHART_COUNTRIES
) -> DataFrame:
    """Return the ``top_n`` countries by rental count."""
    return countries.get_top_countries_by_rentals(
        _load_category_cells(spark, source_dir), top_n
    )


def country_heatmap(
    spark: SparkSession, source_dir: str, top_n: int = countries.MAX_CHART_COUNTRIES
) -> DataFrame:
    """Return the country-by-category heatmap for the ``top_n`` countries by rental count."""
    return countries.build_heatmap(_load_category_cells(spark, source_dir), top_n)


def country_category_association(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the association between customer country and rented film category."""
    return countries.compute_association(_load_category_cells(spark, source_dir))


def film_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each catalogue entry's all-time rental count and its last rental date, if recent."""
    return occupancy.compute_all_time_occupancy(_load_star(spark, source_dir))


def occupancy_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of the catalogue that has never been rented."""
    return occupancy.summary(
        occupancy.count_entries_by_category(film_occupancy(spark, source_dir))
    )


def occupancy_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank categories by their share of never-rented entries."""
    counts = occupancy.count_entries_by_category(film_occupancy(spark, source_dir))
    return occupancy.rank_categories_by_unrented_share(counts)


def never_rented_films(
    spark: SparkSession, source_dir: str, limit: int = occupancy.MAX_LISTED_ENTRIES
) -> DataFrame:
    """Return the first ``limit`` catalogue entries that have never been rented."""
    return occupancy.list_unrented_entries(film_occupancy(spark, source_dir), limit)


def occupancy_recent(
    spark: SparkSession,
    source_dir: str,
    months: int = occupancy.RECENT_MONTHS,
    anchor: date | None = None,
) -> DataFrame:
    """Count each entry's rentals in the ``months`` up to ``anchor`` (default: latest rental date)."""
    star = _load_star(spark, source_dir)
    daily_rentals = occupancy.count_daily_rentals(star)
    return occupancy.compute_recent_occupancy(
        star, daily_rentals if anchor else materialize(daily_rentals), months, anchor
    )


def occupancy_trend(
    spark: SparkSession,
    source_dir: str,
    anchors: Sequence[date] = CALENDAR.month_ends(),
    months: int = occupancy.RECENT_MONTHS,
) -> DataFrame:
    """Count in-use, idle and not-yet-rented entries by category as of each anchor date."""
    return occupancy.compute_occupancy_trend(
        _load_star(spark, source_dir), anchors, months
    )


def _load_star(spark: SparkSession, source_dir: str) -> StarSchema:
    return build_lazy_star(read_extracts(spark, source_dir))


def _load_monthly_revenue(spark: SparkSession, source_dir: str, year: int) -> DataFrame:
    source = filter_by_rental_year(read_extracts(spark, source_dir), year)
    return revenue.aggregate_monthly_by_category(build_lazy_star(source), year)


def _load_category_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    # All customer versions are current after an initial load, so skip the expired-version filter.
    return countries.category_cells(_load_star(spark, source_dir), current_only=False)
