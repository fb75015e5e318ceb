"""Business rule expressions for rental durations, late fees, loyalty segments and categories."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    coalesce,
    explode,
    greatest,
    lit,
    to_date,
    when,
)

from reelmart.functions.arrays import distinct_non_null
from reelmart.functions.dates import days_between
from reelmart.functions.money import MEASURE_TYPE
from reelmart.settings import RULES, BusinessRules

# Dashboard labels for the loyalty segments, from most to least active.
LOYAL = "Fidèle"
REGULAR = "Régulier"
OCCASIONAL = "Occasionnel"


def days_kept(as_of: date) -> Column:
    """Count calendar days from rental to return, or to ``as_of`` if not yet returned."""
    return days_between("rental_date", coalesce(to_date("return_date"), lit(as_of)))


def late_fee(
    days: Column, allowed_days: Column, rules: BusinessRules = RULES
) -> Column:
    """Compute the late fee at a flat rate per overdue day, or 0 if ``days`` is null."""
    days_overdue = greatest(days - allowed_days, lit(0))
    return (days_overdue.cast("decimal(10,0)") * lit(rules.daily_fee)).cast(
        MEASURE_TYPE
    )


def segment(rental_count: Column, rules: BusinessRules = RULES) -> Column:
    """Map a lifetime rental count to a loyalty segment."""
    return (
        when(rental_count >= rules.loyal_from, LOYAL)
        .when(rental_count >= rules.regular_from, REGULAR)
        .otherwise(OCCASIONAL)
    )


def explode_categories() -> Column:
    """Explode a film's categories into one ``category`` row per distinct non-null value."""
    return explode(distinct_non_null("categories")).alias("category")


def main_category() -> Column:
    """Return the category a film's rentals are attributed to: the maximum in code point order."""
    return array_max("categories").alias("category")
