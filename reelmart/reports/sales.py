"""Sales reports on the operational tables, including rows that the warehouse would not load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, lit

from reelmart.functions.money import total
from reelmart.functions.rentals import explode_categories
from reelmart.sources.entities import (
    distinct_payments,
    distinct_rentals,
    stores_with_manager,
)
from reelmart.sources.extracts import Source


def payments_by_copy(source: Source, **group_by: Column) -> DataFrame:
    """Sum ``amount`` by rental and any ``group_by`` columns, adding the film and store ids."""
    rentals = distinct_rentals(source, "inventory_id").join(
        source.inventory, "inventory_id"
    )
    group_columns = (column.alias(name) for name, column in group_by.items())
    return (
        distinct_payments(source, "rental_id", "amount", *group_columns)
        .groupBy("rental_id", *group_by)
        .agg(F.sum("amount").alias("amount"))
        .join(rentals.select("rental_id", "film_id", "store_id"), "rental_id")
    )


def by_store(source: Source) -> DataFrame:
    """Return total sales for each store's copies. Stores with the same label are not merged."""
    sales = (
        payments_by_copy(source)
        .groupBy("store_id")
        .agg(total("amount").alias("total_sales"))
    )
    return sales.join(stores_with_manager(source), "store_id").select(
        "store_id",
        concat("city", lit(","), "country").alias("store"),
        col("manager_name").alias("manager"),
        "total_sales",
    )


def by_category(source: Source) -> DataFrame:
    """Return total sales per category. A film counts in full in each of its categories."""
    sales = (
        payments_by_copy(source).groupBy("film_id").agg(F.sum("amount").alias("amount"))
    )
    categories = source.films.select("film_id", explode_categories())
    return (
        sales.join(categories, "film_id")
        .groupBy("category")
        .agg(total("amount").alias("total_sales"))
        .orderBy(desc("total_sales"), "category")
    )
