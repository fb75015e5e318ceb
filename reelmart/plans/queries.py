"""End-to-end jobs that run on a directory of extracts.

If ``warehouse_dir`` is omitted, a job starts from an empty warehouse in a new scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import spellings
from reelmart.operators.collation import CASE_ACCENT_INSENSITIVE
from reelmart.plans import publish, views
from reelmart.plans.load import LOAD_INPUTS, load_warehouse
from reelmart.settings import AS_OF, CALENDAR, REPORT_YEAR, DateRange
from reelmart.sources.extracts import read_extracts, read_verified_extracts
from reelmart.sources.scratch import new_scratch_path
from reelmart.warehouse.star import StarSchema
from reelmart.warehouse.storage import open_warehouse

REVENUE_BY_RATING_AND_SEGMENT = """
    SELECT film.rating, customer.segment, count(*) AS nb_rentals,
           CAST(sum(fact.amount) AS DECIMAL(18, 2)) AS total_revenue
    FROM fact_rental AS fact
    JOIN dim_date AS day ON day.date_key = fact.date_key AND day.year = fact.rental_year
    JOIN dim_film AS film USING (film_key)
    JOIN dim_customer AS customer USING (customer_key)
    WHERE day.full_date BETWEEN :first_day AND :last_day
    GROUP BY film.rating, customer.segment
"""

COPIES_HELD_BY_COUNTRY = """
    SELECT held.store_id, holder.country, count(*) AS copies_held
    FROM (SELECT store_id, inventory_held_by_customer(inventory_id) AS id FROM inventory) AS held
    JOIN customer_list AS holder USING (id)
    WHERE holder.notes = :notes
    GROUP BY held.store_id, holder.country
"""


def warehouse_first_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    calendar: DateRange = CALENDAR,
) -> DataFrame:
    """Validate the extracts, load the warehouse and return the load counts per table."""
    source = read_verified_extracts(spark, source_dir, LOAD_INPUTS)
    return load_warehouse(source, open_warehouse(spark, warehouse_dir), as_of, calendar)


def dashboard_publish(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Load the warehouse, publish the dashboard responses and return their control totals."""
    output_dir = output_dir or new_scratch_path(spark, "answers")
    publish.publish_responses(
        _loaded_star(spark, source_dir, warehouse_dir, as_of), output_dir
    )
    return publish.control_totals(spark, output_dir)


def warehouse_sql(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(REPORT_YEAR, 1, 1),
    last_day: date = date(REPORT_YEAR, 12, 31),
) -> DataFrame:
    """Load the warehouse and run a SQL query for revenue by film rating and customer segment."""
    star = _loaded_star(spark, source_dir, warehouse_dir, AS_OF)
    query_params = {"first_day": first_day, "last_day": last_day}
    return views.query_warehouse(star, REVENUE_BY_RATING_AND_SEGMENT, query_params)


def spelling_variant_totals(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    collation: str = CASE_ACCENT_INSENSITIVE,
) -> DataFrame:
    """Load the warehouse and aggregate its facts by name, ignoring case and accents by default."""
    star = _loaded_star(spark, source_dir, warehouse_dir, AS_OF)
    return spellings.compute_variant_totals(star, collation)


def operations_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Query the operational views for copies held by active customers, by store and country."""
    source = read_extracts(spark, source_dir)
    return views.query_source(source, COPIES_HELD_BY_COUNTRY, {"notes": "active"})


def _loaded_star(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, as_of: date
) -> StarSchema:
    warehouse = open_warehouse(spark, warehouse_dir)
    load_warehouse(
        read_verified_extracts(spark, source_dir, LOAD_INPUTS), warehouse, as_of
    )
    return warehouse.star()
