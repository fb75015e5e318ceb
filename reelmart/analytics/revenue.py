"""Revenue over time by film category, attributed to the rental month, not the payment month."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    lag,
    lit,
    struct,
    to_date,
    trunc,
    when,
)

from reelmart.analytics.measures import (
    sum_measures,
    nb_rentals,
    total_late_fees,
    total_revenue,
)
from reelmart.functions import dates
from reelmart.functions.money import or_zero, total
from reelmart.operators.summaries import fill_grid, ordered_list
from reelmart.settings import REPORT_YEAR
from reelmart.warehouse.star import StarSchema


def aggregate_monthly_by_category(
    star: StarSchema, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate revenue, late fees and rentals for each month and category with facts in ``year``."""
    days_of_year = star.dim_date.where(col("year") == year)
    return (
        star.fact_rental.where(col("rental_year") == year)
        .join(broadcast(days_of_year), "date_key")
        .groupBy("year", "month", "month_name", "category")
        .agg(total_revenue(), total_late_fees(), nb_rentals())
    )


def compute_monthly_totals(monthly_revenue: DataFrame) -> DataFrame:
    """Sum each month's revenue across all categories."""
    return monthly_revenue.groupBy("month", "month_name").agg(
        total("total_revenue").alias("total")
    )


def build_chart_series(monthly_revenue: DataFrame) -> DataFrame:
    """Build a zero-filled series per category, covering every month that has any revenue."""
    return fill_grid(monthly_revenue, "month", "category", "total_revenue").select(
        "category",
        "month",
        dates.lookup_name(col("month"), dates.MONTH_LABELS).alias("month_label"),
        or_zero("total_revenue").alias("revenue"),
    )


def build_month_table(monthly_revenue: DataFrame) -> DataFrame:
    """Build one row per month listing all of the year's categories, with null for missing revenue."""
    entry = struct("category", col("total_revenue").alias("revenue"))
    revenues = ordered_list(entry, "category").alias("revenues")
    return (
        fill_grid(monthly_revenue, "month", "category", "total_revenue")
        .groupBy(
            "month",
            dates.lookup_name(col("month"), dates.MONTH_NAMES).alias("month_name"),
        )
        .agg(revenues, total("total_revenue").alias("total"))
    )


def pivot_month_table(month_table: DataFrame) -> DataFrame:
    """Pivot the output of ``build_month_table`` into one revenue column per category.

    Collects one row to get the category names.
    """
    first_row = month_table.select("revenues.category").first()
    column_names = _make_unique_column_names(
        first_row[0] if first_row else [], taken=("month", "month_name", "total")
    )
    revenue_columns = (
        col("revenues")[index]["revenue"].alias(name)
        for index, name in enumerate(column_names)
    )
    return month_table.select("month", "month_name", *revenue_columns, "total")


def aggregate_by_segment_at_rental(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by customer segment, using a point-in-time join on rental date.

    The segment is null for rentals before a customer's first version. Facts are pre-aggregated by
    customer and day to limit join skew from the walk-in account.
    """
    rental_date = dates.key_date(col("date_key"))
    daily_totals = facts.groupBy("customer_id", "date_key").agg(
        total_revenue(), nb_rentals()
    )
    join_condition = (col("customer_id") == col("version_of")) & rental_date.between(
        col("date_from"), coalesce("date_to", rental_date)
    )
    return (
        daily_totals.join(
            versions.withColumnRenamed("customer_id", "version_of"),
            join_condition,
            "left",
        )
        .groupBy(dates.month_start(rental_date).alias("month_start"), "segment")
        .agg(*sum_measures("total_revenue"))
    )


def build_calendar_rollup(star: StarSchema) -> DataFrame:
    """Roll up totals and exact distinct customer counts by month, quarter, year and all time.

    Each period has one row per category, plus a subtotal row with a null category. A distinct count
    over grouping sets would shuffle every customer eight times. Instead, a customer is counted only
    in their first active month of each period, which makes the counts additive.
    """
    month_lookup = star.dim_date.select(
        "date_key", dates.month_start("full_date").alias("month")
    )
    category_window = Window.partitionBy("customer_id").orderBy("category", "month")
    customer_window = Window.partitionBy("customer_id").orderBy("month", "category")
    is_same_category = lag("category").over(category_window) == col("category")
    measure_sums = sum_measures("total_revenue", "total_late_fees")
    monthly_activity = (
        star.fact_rental.join(month_lookup, "date_key")
        .groupBy("customer_id", "month", "category")
        .agg(total_revenue(), total_late_fees(), nb_rentals())
        .withColumn(
            "previous", when(is_same_category, lag("month").over(category_window))
        )
        .withColumn("previous_in_any", lag("month").over(customer_window))
        .groupBy("month", "category", "previous", "previous_in_any")
        .agg(*measure_sums, F.count("*").alias("customers"))
    )
    last_seen_by_scope = create_map(
        lit(False), "previous", lit(True), "previous_in_any"
    )
    period_starts = create_map(
        *(dates.month_label("month"), col("month")),
        *(dates.quarter_label("month"), trunc("month", "quarter")),
        *(dates.year_label("month"), trunc("month", "year")),
        *(lit("all"), to_date(lit("0001-01-01"))),
    )
    first_seen_count = when(col("last_seen") >= col("start"), 0).otherwise(
        col("customers")
    )
    return (
        monthly_activity.select(
            "*", explode(last_seen_by_scope).alias("all_categories", "last_seen")
        )
        .select("*", explode(period_starts).alias("period", "start"))
        .groupBy(
            "period", when(~col("all_categories"), col("category")).alias("category")
        )
        .agg(*measure_sums, F.sum(first_seen_count).alias("nb_customers"))
    )


def _make_unique_column_names(
    categories: Sequence[str], taken: Sequence[str]
) -> list[str]:
    """Convert categories to column names, adding a numeric suffix on case-insensitive collisions."""
    used_names = {"", *taken}
    column_names = []
    for category in categories:
        candidates = (
            f"{category} ({suffix})" if suffix > 1 else category for suffix in count(1)
        )
        column_names.append(
            next(name for name in candidates if name.lower() not in used_names)
        )
        used_names.add(column_names[-1].lower())
    return column_names
