"""Forecast weekly revenue per store.

Store-level weekly revenue is mostly noise, while the chain total shows clear seasonality. The
forecast is therefore top-down: the chain total is projected from its recent level and last year's
seasonal pattern, then allocated to stores by their historical revenue share.
"""

from collections.abc import Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    floor,
    greatest,
    lit,
    posexplode,
    try_divide,
    when,
)

from reelmart.functions.dates import days_between
from reelmart.functions.money import or_zero
from reelmart.reports.sales import payments_by_copy
from reelmart.sources.extracts import Source
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import store

HORIZON_WEEKS = 8

_WEEKS_PER_YEAR = 52
# Number of weeks averaged to estimate the chain's revenue level.
_LEVEL_WEEKS = 8
# Half-life of the exponential decay that weights past weeks in a store's revenue share.
_HALF_LIFE_WEEKS = 13


def forecast(
    source: Source, first_week: date, output_dir: str, weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Forecast each store's revenue from ``first_week`` (a Monday), using only earlier payments.

    Writes forecast and actual revenue to ``output_dir``, along with the total absolute error of
    the forecast and of a naive baseline that repeats the last observed week.
    """
    if first_week.weekday() != 0 or not 0 < weeks < _WEEKS_PER_YEAR:
        raise ValueError("a forecast starts on a Monday and covers less than a year")
    week = floor(days_between(lit(first_week), "payment_date") / 7).cast("int")
    weekly_revenue = materialize(
        payments_by_copy(source, week=week)
        .groupBy("store_id", "week")
        .agg(F.sum("amount").alias("revenue"))
    )
    history = weekly_revenue.where(col("week") < 0)
    totals = dict(
        history.groupBy("week").agg(F.sum("revenue").cast("double")).collect()
    )

    store_weighted = F.sum(col("revenue") * F.pow(2.0, col("week") / _HALF_LIFE_WEEKS))
    chain_weighted = sum(
        total * 2 ** (week / _HALF_LIFE_WEEKS) for week, total in totals.items()
    )
    shares = history.groupBy("store_id").agg(
        try_divide(store_weighted, lit(chain_weighted)).alias("share"),
        F.sum(when(col("week") == -1, col("revenue"))).alias("last_week"),
    )
    projection = posexplode(lit(forecast_chain_totals(totals, weeks))).alias(
        "week", "chain"
    )
    forecasts = (
        source.stores.join(shares, "store_id", "left")
        .select("store_id", "share", "last_week", projection)
        .join(weekly_revenue, ["store_id", "week"], "left")
        .select(
            "store_id",
            date_add(lit(first_week), col("week") * 7).alias("week_start"),
            or_zero("revenue").alias("actual_revenue"),
            greatest(col("share") * col("chain"), lit(0.0)).alias("forecast_revenue"),
            or_zero("last_week").alias("last_known_revenue"),
        )
    )
    forecasts = store(forecasts, f"{output_dir}/forecasts")
    errors = forecasts.agg(
        F.sum(F.abs(col("forecast_revenue") - col("actual_revenue"))).alias(
            "absolute_error"
        ),
        F.sum(F.abs(col("last_known_revenue") - col("actual_revenue"))).alias(
            "naive_error"
        ),
    )
    store(errors, f"{output_dir}/quality")
    return forecasts.drop("last_known_revenue")


def forecast_chain_totals(totals: Mapping[int, float], weeks: int) -> list[float]:
    """Forecast weeks 0, 1, ... from the totals of weeks -1, -2, ...; missing weeks count as zero.

    Scales last year's smoothed totals for the same weeks by year-over-year growth. Without a year
    of history, falls back to a flat forecast at the recent level.
    """

    def mean_total(start_week: int, end_week: int) -> float:
        return fmean(totals.get(week, 0.0) for week in range(start_week, end_week + 1))

    level = mean_total(-_LEVEL_WEEKS, -1)
    baseline_weeks = range(-_WEEKS_PER_YEAR - _LEVEL_WEEKS, -_WEEKS_PER_YEAR)
    if any(totals.get(week, 0.0) <= 0 for week in baseline_weeks):
        return [level] * weeks
    growth = level / mean_total(baseline_weeks[0], baseline_weeks[-1])
    prior_year_weeks = range(-_WEEKS_PER_YEAR, weeks - _WEEKS_PER_YEAR)
    return [growth * mean_total(week - 1, week + 1) for week in prior_year_weeks]
