"""Cleaned and joined views of the source tables, used as inputs by most jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from reelmart.functions.rentals import main_category
from reelmart.functions.text import full_name
from reelmart.sources.extracts import Source


def distinct_rentals(source: Source, *columns: Column | str) -> DataFrame:
    """Return deduplicated rentals with ``rental_id`` and the given columns.

    Redelivered rows are exact duplicates, so only the requested columns need to be shuffled, and
    downstream filters on them are still pushed down to the scan.
    """
    return source.rentals.select("rental_id", *columns).distinct()


def distinct_payments(source: Source, *columns: Column | str) -> DataFrame:
    """Return deduplicated payments with ``payment_id`` and the given columns."""
    return source.payments.select("payment_id", *columns).distinct()


def copies_with_film(source: Source) -> DataFrame:
    """Join each inventory copy to its film's title and rental terms, dropping unmatched copies."""
    film_terms_df = source.films.select(
        "film_id",
        "title",
        main_category(),
        col("rental_duration").alias("allowed_days"),
        "rental_rate",
        "replacement_cost",
    )
    return source.inventory.select("inventory_id", "film_id", "store_id").join(
        film_terms_df, "film_id"
    )


def film_rentals(source: Source, *columns: Column | str) -> DataFrame:
    """Inner join ``distinct_rentals`` to ``copies_with_film`` on ``inventory_id``."""
    rentals_df = distinct_rentals(source, "inventory_id", *columns)
    return rentals_df.join(copies_with_film(source), "inventory_id")


def join_address(df: DataFrame, source: Source) -> DataFrame:
    """Add address columns to customers, staff or stores, dropping rows with no matching address."""
    return df.join(source.addresses.drop("last_update"), "address_id")


def stores_with_manager(source: Source) -> DataFrame:
    """Join each store to its address and manager, dropping stores that lack either."""
    managers_df = source.staff.select(
        col("staff_id").alias("manager_staff_id"), full_name().alias("manager_name")
    )
    stores_df = join_address(source.stores, source).join(
        managers_df, "manager_staff_id"
    )
    return stores_df.select(
        "store_id", "address", "district", "city", "country", "manager_name"
    )
