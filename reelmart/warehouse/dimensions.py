"""Build dimension rows from the source, before surrogate keys are assigned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    dayofmonth,
    lit,
    month,
    quarter,
    weekday,
    year,
)

from reelmart.functions.dates import DAY_NAMES, MONTH_NAMES, date_key, lookup_name
from reelmart.functions.rentals import explode_categories, segment
from reelmart.settings import RULES, DateRange, BusinessRules
from reelmart.sources.entities import distinct_rentals, join_address
from reelmart.sources.extracts import Source

CUSTOMER_DETAILS = ("first_name", "last_name", "email")
TRACKED_CUSTOMER_COLUMNS = ("city", "country", "segment")


def build_date_dimension(spark: SparkSession, calendar: DateRange) -> DataFrame:
    """Return one row per calendar day. Monday is weekday 1, and ``is_holiday`` is always false."""
    num_days = max((calendar.last_day - calendar.first_day).days + 1, 0)
    day = date_add(lit(calendar.first_day), col("id").cast("int"))
    day_of_week = weekday(day) + 1
    return spark.range(num_days, numPartitions=1).select(
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        dayofmonth(day).alias("day"),
        month(day).alias("month"),
        lookup_name(month(day), MONTH_NAMES).alias("month_name"),
        quarter(day).alias("quarter"),
        year(day).alias("year"),
        day_of_week.alias("day_of_week"),
        lookup_name(day_of_week, DAY_NAMES).alias("day_name"),
        day_of_week.isin(6, 7).alias("is_weekend"),
        lit(False).alias("is_holiday"),
    )


def build_film_dimension(films: DataFrame) -> DataFrame:
    """Return one row per film and category. Films without a category are dropped."""
    return films.select(
        "film_id",
        "title",
        explode_categories(),
        "rating",
        "release_year",
        col("language_name").alias("language"),
        "rental_duration",
    )


def build_customer_snapshot(
    source: Source, rules: BusinessRules = RULES, rental_counts: DataFrame | None = None
) -> DataFrame:
    """Return customers with a known address, including their lifetime rental count and segment."""
    with_address = join_address(source.customers, source)
    customers = with_address.select("customer_id", *CUSTOMER_DETAILS, "city", "country")
    return with_segment(customers, source, rules, rental_counts)


def with_segment(
    customers: DataFrame,
    source: Source,
    rules: BusinessRules,
    rental_counts: DataFrame | None = None,
) -> DataFrame:
    """Add each customer's lifetime ``rental_count`` (paid and unpaid) and the derived ``segment``.

    If the source does not hold all rentals, pass ``rental_counts`` with a ``count`` per ``customer_id``.
    """
    if rental_counts is None:
        rental_counts = (
            distinct_rentals(source, "customer_id").groupBy("customer_id").count()
        )
    rental_count = coalesce("count", lit(0))
    return (
        customers.join(rental_counts, "customer_id", "left")
        .withColumns(
            {"rental_count": rental_count, "segment": segment(rental_count, rules)}
        )
        .drop("count")
    )
