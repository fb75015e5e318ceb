"""Catalogue occupancy: the share of the catalogue that is rented.

A catalogue entry is a (film, category) pair. Facts are attributed only to a film's primary
category, so its other entries always appear as never rented.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from reelmart.analytics.measures import sum_measures, nb_rentals
from reelmart.functions.dates import date_key, key_date
from reelmart.functions.money import PERCENT_TYPE, percent
from reelmart.operators.summaries import position
from reelmart.settings import DateRange
from reelmart.warehouse.dimensions import build_date_dimension
from reelmart.warehouse.star import StarSchema

RECENT_MONTHS = 3
MAX_CHART_CATEGORIES = 10
MAX_LISTED_ENTRIES = 20

# Dashboard status labels for entries without and with rentals.
NEVER_RENTED, RENTED = "Jamais loué", "Loué"


def compute_all_time_occupancy(
    star: StarSchema, months: int = RECENT_MONTHS
) -> DataFrame:
    """Return each entry's all-time rentals and latest rental in the calendar's last ``months``."""
    end_date = star.dim_date.agg(F.max("full_date")).scalar()
    rental_date_key = col("date_key")
    is_recent = rental_date_key.between(
        date_key(add_months(end_date, -months)), date_key(end_date)
    )
    usage = star.fact_rental.groupBy("film_id", "category").agg(
        nb_rentals(), F.max(when(is_recent, rental_date_key)).alias("last_key")
    )
    return _entries(star, usage)


def count_daily_rentals(star: StarSchema) -> DataFrame:
    """Count facts by catalogue entry and day."""
    return star.fact_rental.groupBy("film_id", "category", "date_key").agg(nb_rentals())


def compute_recent_occupancy(
    star: StarSchema,
    daily_rentals: DataFrame,
    months: int = RECENT_MONTHS,
    anchor: date | None = None,
) -> DataFrame:
    """Sum ``count_daily_rentals`` output per entry over a lookback window of ``months``.

    The window ends on ``anchor``, which defaults to the latest rental date across all entries.
    """
    end_date = (
        lit(anchor)
        if anchor
        else daily_rentals.agg(key_date(F.max("date_key"))).scalar()
    )
    date_key_range = date_key(add_months(end_date, -months)), date_key(end_date)
    usage = (
        daily_rentals.where(col("date_key").between(*date_key_range))
        .groupBy("film_id", "category")
        .agg(*sum_measures(), F.max("date_key").alias("last_key"))
    )
    return _entries(star, usage)


def compute_occupancy_trend(
    star: StarSchema, anchors: Sequence[date], months: int = RECENT_MONTHS
) -> DataFrame:
    """Count each category's entries by rental status as of each anchor date.

    An entry is ``in_use`` if it was rented in the ``months`` up to the anchor, ``gone_idle`` if it
    was only rented earlier, and ``not_yet_rented`` otherwise. To avoid duplicating facts per
    anchor, each fact is mapped to the index range of anchors whose lookback window contains its
    date. The number of distinct ranges per entry is at most twice the number of anchors.
    """
    if not anchors or months < 0:
        raise ValueError("a trend needs an anchor, and a period that is not negative")
    anchor_dates = lit(sorted(set(anchors)))
    day = col("full_date")
    floor_date = min(anchors) - timedelta(days=31 * months + 1)
    anchor_range = struct(
        size(F.filter(anchor_dates, lambda anchor: anchor < day)).alias("first"),
        size(
            F.filter(anchor_dates, lambda anchor: add_months(anchor, -months) <= day)
        ).alias("end"),
    )
    calendar = build_date_dimension(
        star.dim_film.sparkSession, DateRange(floor_date, max(anchors))
    )
    clamped_date_key = greatest("date_key", date_key(lit(floor_date)))
    usage = (
        star.fact_rental.withColumn("date_key", clamped_date_key)
        .join(
            broadcast(calendar.select("date_key", anchor_range.alias("run"))),
            "date_key",
        )
        .select("film_id", "category", "run.*")
        .distinct()
        .groupBy("film_id", "category")
        .agg(
            collect_list(struct("first", "end")).alias("runs"),
            F.min("first").alias("first"),
        )
    )
    anchor_index = col("place")
    in_use = exists(
        "runs",
        lambda bounds: (bounds["first"] <= anchor_index)
        & (anchor_index < bounds["end"]),
    )
    rented_count = count_if(col("first") <= anchor_index)
    return (
        star.dim_film.join(usage, ["film_id", "category"], "left")
        .select(
            "category",
            "runs",
            "first",
            posexplode(anchor_dates).alias("place", "anchor"),
        )
        .withColumn("used", in_use)
        .groupBy("anchor", "category")
        .agg(
            count("*").alias("total"),
            count_if("used").alias("in_use"),
            (rented_count - count_if("used")).alias("gone_idle"),
            (count("*") - rented_count).alias("not_yet_rented"),
        )
    )


def count_entries_by_category(entries: DataFrame) -> DataFrame:
    """Count rented and never-rented entries by category."""
    is_unrented = col("times_rented") == 0
    return entries.groupBy("category").agg(
        count_if(~is_unrented).alias("rented"), count_if(is_unrented).alias("never")
    )


def summary(counts: DataFrame) -> DataFrame:
    """Return one row of rented and never-rented totals, with percentages that sum to 100."""
    unrented_count = coalesce(F.sum("never"), lit(0))
    rented_count = coalesce(F.sum("rented"), lit(0))
    pct_never = percent(unrented_count, unrented_count + rented_count)
    return counts.agg(
        (unrented_count + rented_count).alias("total"),
        unrented_count.alias("never_rented"),
        rented_count.alias("rented_count"),
        pct_never.alias("pct_never"),
        (100 - pct_never).cast(PERCENT_TYPE).alias("pct_rented"),
    )


def rank_categories_by_unrented_share(
    counts: DataFrame, top_n: int = MAX_CHART_CATEGORIES
) -> DataFrame:
    """Rank categories by their share of never-rented entries, highest first."""
    unrented_count = col("never")
    shares = counts.withColumn(
        "pct_never", percent(unrented_count, unrented_count + col("rented"))
    )
    ranked = shares.select(position(desc("pct_never"), "category").alias("pos"), "*")
    return ranked.withColumn("in_chart", col("pos") <= top_n)


def list_unrented_entries(
    entries: DataFrame, limit: int = MAX_LISTED_ENTRIES
) -> DataFrame:
    """Return the first ``limit`` entries with no rentals, ordered by film id and category."""
    sort_keys = ("film_id", "category")
    unrented = entries.where(col("times_rented") == 0).orderBy(*sort_keys).limit(limit)
    return unrented.select(
        position(*sort_keys).alias("pos"), *sort_keys, "title", "times_rented"
    )


def _entries(star: StarSchema, usage: DataFrame) -> DataFrame:
    return star.dim_film.join(usage, ["film_id", "category"], "left").select(
        "film_id",
        "category",
        "title",
        coalesce("nb_rentals", lit(0)).alias("times_rented"),
        key_date(col("last_key")).alias("last_rental_date"),
        when(col("nb_rentals").isNull(), NEVER_RENTED)
        .otherwise(RENTED)
        .alias("status"),
    )
