"""Inventory reports on physical copies. A rental is open while its return date is null."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from reelmart.operators.joins import with_group_totals
from reelmart.operators.ordering import preceding_rows_window, with_preceding_max
from reelmart.settings import DateRange
from reelmart.sources.entities import distinct_rentals
from reelmart.sources.extracts import Source


def shelf_status(source: Source) -> DataFrame:
    """Return every copy with its film, store and ``in_stock`` flag."""
    open_counts = (
        source.rentals.where(col("return_date").isNull())
        .groupBy("inventory_id")
        .count()
    )
    return source.inventory.join(open_counts, "inventory_id", "left").select(
        "film_id", "store_id", "inventory_id", col("count").isNull().alias("in_stock")
    )


def copies_by_film(
    source: Source,
    in_stock: bool,
    film_id: int | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """Return either in-stock or rented-out copies, with their count per film and store."""
    copies = shelf_status(source).where(col("in_stock") == in_stock).drop("in_stock")
    for column, filter_value in {"film_id": film_id, "store_id": store_id}.items():
        if filter_value is not None:
            copies = copies.where(col(column) == filter_value)
    return with_group_totals(
        copies, ["film_id", "store_id"], count("*").alias("film_count")
    )


def holders(source: Source) -> DataFrame:
    """Return the customer holding each copy, or null unless it has exactly one open rental."""
    sole_customer_id = when(count("*") == 1, F.min("customer_id"))
    rented_copies = (
        distinct_rentals(source, "inventory_id", "customer_id", "return_date")
        .where(col("return_date").isNull())
        .groupBy("inventory_id")
        .agg(sole_customer_id.alias("customer_id"), count("*").alias("count"))
    )
    return source.inventory.join(rented_copies, "inventory_id", "left").select(
        "inventory_id", "customer_id", coalesce("count", lit(0)).alias("open_rentals")
    )


def turnover(source: Source, as_of: date, days: int) -> DataFrame:
    """Return rentals per copy by store and film over the ``days`` before ``as_of``."""
    rental_date = col("rental_date")
    rental_counts = (
        distinct_rentals(source, "inventory_id", "rental_date")
        .where((rental_date >= as_of - timedelta(days=days)) & (rental_date < as_of))
        .groupBy("inventory_id")
        .count()
    )
    return (
        source.inventory.join(rental_counts, "inventory_id", "left")
        .groupBy("store_id", "film_id")
        .agg(
            count("*").alias("copies"),
            count_if(col("count").isNull()).alias("idle_copies"),
            coalesce(F.sum("count"), lit(0)).alias("rentals"),
        )
        .withColumn("rentals_per_copy", col("rentals") / col("copies"))
    )


def find_overlapping_rentals(source: Source) -> DataFrame:
    """Return rentals that started before their copy was returned, each with its blocking rental.

    The blocking rental is the earlier rental with the latest return. If any earlier rental
    overlaps, that one does too, so a running maximum finds it without a pairwise self-join.
    """
    rentals = distinct_rentals(source, "inventory_id", "rental_date", "return_date")
    # Invert the id so that the maximum breaks ties on return date in favour of the lowest id.
    return_sort_key = struct(
        col("return_date").isNull().alias("is_open"),
        "return_date",
        bitwise_not("rental_id").alias("inverted_id"),
    )
    candidates = with_preceding_max(
        rentals,
        ["inventory_id"],
        ["rental_date", "rental_id"],
        return_sort_key,
        "blocker",
    )
    has_overlap = col("blocker.is_open") | (
        col("blocker.return_date") > col("rental_date")
    )
    return candidates.where(has_overlap).select(
        "rental_id",
        "inventory_id",
        "rental_date",
        bitwise_not("blocker.inverted_id").alias("blocking_rental_id"),
        col("blocker.return_date").alias("blocking_return_date"),
    )


def daily_utilisation(source: Source, calendar: DateRange) -> DataFrame:
    """Return the daily fraction of each store's copies rented out. Return days count as in stock.

    Each rental interval becomes a +1 and a -1 delta in a running sum. Days without changes are
    forward-filled last, so neither per-day rental rows nor the full store-by-day grid is shuffled.
    """
    delta_by_day = create_map("out_day", lit(1), "in_day", lit(-1))
    deltas = (
        _merge_rental_intervals(source, calendar)
        .join(source.inventory, "inventory_id")
        .select("store_id", explode(delta_by_day).alias("day", "step"))
    )
    opening_stock = source.inventory.select(
        "store_id",
        lit(calendar.first_day).alias("day"),
        lit(0).alias("step"),
        "inventory_id",
    )
    store_window = Window.partitionBy("store_id").orderBy("day")
    fill_end_day = coalesce(
        date_sub(lead("day").over(store_window), 1), lit(calendar.last_day)
    )
    stock_levels = (
        deltas.unionByName(opening_stock, allowMissingColumns=True)
        .where(col("day") <= calendar.last_day)
        .groupBy("store_id", "day")
        .agg(count("inventory_id").alias("copies"), F.sum("step").alias("copies_out"))
        .join(source.stores.select("store_id"), "store_id")
        .withColumns(
            {name: F.sum(name).over(store_window) for name in ("copies", "copies_out")}
        )
        .withColumn("until", fill_end_day)
    )
    return stock_levels.select(
        "store_id",
        explode(sequence("day", "until")).alias("full_date"),
        "copies",
        "copies_out",
        (col("copies_out") / col("copies")).alias("utilisation"),
    )


def _merge_rental_intervals(source: Source, calendar: DateRange) -> DataFrame:
    """Return non-overlapping rental date intervals for each copy, clipped to ``calendar``.

    Rentals that start on the same day are merged first, so each copy's window partition has at
    most one row per day.
    """
    start_day = greatest(to_date("rental_date"), lit(calendar.first_day))
    end_day = least(to_date("return_date"), lit(calendar.last_day + timedelta(days=1)))
    preceding_window = preceding_rows_window(["inventory_id"], "out_day")
    return (
        source.rentals.where(start_day < end_day)
        .groupBy("inventory_id", start_day.alias("out_day"))
        .agg(F.max(end_day).alias("in_day"))
        .withColumn(
            "out_day", greatest("out_day", F.max("in_day").over(preceding_window))
        )
        .where(col("out_day") < col("in_day"))
    )
