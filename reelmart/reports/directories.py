"""Customer and staff directories with contact details."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from reelmart.functions.text import full_name
from reelmart.sources.entities import join_address
from reelmart.sources.extracts import Source


def customers(source: Source) -> DataFrame:
    """Return all customers with a known address. ``notes`` marks the active ones."""
    notes = when(col("active"), "active").otherwise("").alias("notes")
    return _build_directory(
        join_address(source.customers, source), "customer_id", notes
    )


def staff(source: Source) -> DataFrame:
    """Return all staff members with a known address."""
    return _build_directory(join_address(source.staff, source), "staff_id")


def _build_directory(
    people: DataFrame, id_column: str, *extra_columns: Column
) -> DataFrame:
    return people.select(
        col(id_column).alias("id"),
        full_name().alias("name"),
        "address",
        col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        *extra_columns,
        col("store_id").alias("sid"),
    )
