"""Date expressions that are independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    element_at,
    format_string,
    lit,
    make_date,
    month,
    quarter,
    to_date,
    trunc,
    year,
)

# French display names for the dashboard. Months start at January and days at Monday.
MONTH_NAMES = (
    "Janvier",
    "Février",
    "Mars",
    "Avril",
    "Mai",
    "Juin",
    "Juillet",
    "Août",
    "Septembre",
    "Octobre",
    "Novembre",
    "Décembre",
)
MONTH_LABELS = (
    "Jan",
    "Fév",
    "Mar",
    "Avr",
    "Mai",
    "Jun",
    "Jul",
    "Aoû",
    "Sep",
    "Oct",
    "Nov",
    "Déc",
)
DAY_NAMES = ("Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi", "Dimanche")


def lookup_name(index: Column, names: Sequence[str]) -> Column:
    """Return the element of ``names`` at a 1-based index."""
    return element_at(lit(list(names)), index)


def date_key(day: Column | str) -> Column:
    """Convert a date or timestamp to a YYYYMMDD integer key."""
    day = to_date(day)
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def key_date(key: Column) -> Column:
    """Convert a YYYYMMDD integer key to a date."""
    return make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(to_date(end), to_date(start)).cast("bigint")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(timestamp), "week")


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    day = to_date(timestamp)
    return year(day) * 12 + month(day) - 1


def year_label(day: Column | str) -> Column:
    """Format a date as a year label, e.g. 2005."""
    return format_string("%04d", year(day))


def quarter_label(day: Column | str) -> Column:
    """Format a date as a quarter label, e.g. 2005-Q1."""
    return format_string("%04d-Q%d", year(day), quarter(day))


def month_label(day: Column | str) -> Column:
    """Format a date as a month label, e.g. 2005-03."""
    return format_string("%04d-%02d", year(day), month(day))
