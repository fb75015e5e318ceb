"""Fact table measures and headline KPIs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, zeroifnull

from reelmart.functions.money import or_zero, total
from reelmart.warehouse.schemas import PRIMARY_KEYS
from reelmart.warehouse.star import StarSchema

# The natural key and label column of each dimension.
_DIMENSION_COLUMNS = {
    "dim_date": ("date_key", "day_name"),
    "dim_film": ("film_id", "title"),
    "dim_customer": ("customer_id", "segment"),
    "dim_store": ("store_id", "manager_name"),
}


def total_revenue() -> Column:
    """Sum payment amounts, net of refunds. Late fees do not count as revenue."""
    return total("amount").alias("total_revenue")


def total_late_fees() -> Column:
    """Sum late fees. A rental's fee is counted once per payment."""
    return total("late_fee").alias("total_late_fees")


def nb_rentals() -> Column:
    """Count fact rows. A rental with two payments counts twice."""
    return coalesce(F.sum("count_rental"), lit(0)).alias("nb_rentals")


def sum_measures(*amount_columns: str) -> list[Column]:
    """Sum the given pre-aggregated columns and ``nb_rentals``, preserving their names."""
    return [
        *(total(name).alias(name) for name in amount_columns),
        F.sum("nb_rentals").alias("nb_rentals"),
    ]


def headline_figures(star: StarSchema) -> DataFrame:
    """Return one row of warehouse-wide totals. Each customer version counts separately."""
    totals = star.fact_rental.agg(
        total_revenue(),
        total_late_fees(),
        nb_rentals().alias("total_rentals"),
        count_distinct("customer_key").alias("total_customers"),
    )
    return totals.withColumns(
        {
            "total_films": star.dim_film.agg(count("*")).scalar(),
            "total_stores": star.dim_store.agg(count("*")).scalar(),
        }
    )


def aggregate_by_dimension_member(star: StarSchema) -> DataFrame:
    """Aggregate facts by dimension member, for reconciling copies of a star schema."""
    amount_columns = ("total_revenue", "total_late_fees")

    def aggregate_dimension(
        table: str, natural_key: str, label_column: str
    ) -> DataFrame:
        members = getattr(star, table)
        key = PRIMARY_KEYS[table]
        totals = star.fact_rental.groupBy(key).agg(
            nb_rentals(), total_revenue(), total_late_fees()
        )
        return members.join(totals, key, "left").select(
            lit(table).alias("table_name"),
            col(natural_key).cast("long").alias("natural_id"),
            (col("category") if "category" in members.columns else lit("")).alias(
                "category"
            ),
            col(label_column).alias("label"),
            zeroifnull("nb_rentals").alias("nb_rentals"),
            *(or_zero(name).alias(name) for name in amount_columns),
        )

    return reduce(
        DataFrame.union,
        (
            aggregate_dimension(table, *columns)
            for table, columns in _DIMENSION_COLUMNS.items()
        ),
    )
