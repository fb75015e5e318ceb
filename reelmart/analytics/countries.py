"""Revenue and category preferences by customer country.

The dashboard counts only facts whose customer version is still current, so a customer's earlier
rentals are excluded once they move or change segment. ``compute_historical_revenue`` reports both
all-version and current-version totals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    isnull,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from reelmart.analytics.measures import (
    sum_measures,
    nb_rentals,
    total_late_fees,
    total_revenue,
)
from reelmart.functions.money import MEASURE_TYPE, or_zero, total
from reelmart.operators.joins import force_reshuffle
from reelmart.operators.summaries import (
    fill_grid,
    ordered_list,
    global_aggregate,
    position,
)
from reelmart.warehouse.star import StarSchema

MAX_CHART_COUNTRIES = 20
MAX_LISTED_COUNTRIES = 15


def revenue(star: StarSchema, current_only: bool = True) -> DataFrame:
    """Aggregate revenue, rentals and the exact count of renting customer versions by country."""
    version_totals = (
        _filter_current_versions(_aggregate_by_customer_version(star), star)
        if current_only
        else _aggregate_by_customer_version(star)
    )
    customer_count = count("*").alias("nb_customers")
    return version_totals.groupBy(_country_column()).agg(
        *sum_measures("total_revenue"), customer_count
    )


def rank_by_revenue(
    country_totals: DataFrame, top_n: int = MAX_CHART_COUNTRIES
) -> DataFrame:
    """Rank the output of ``revenue`` and add the average revenue per rental."""
    avg_basket = F.round(col("total_revenue") / col("nb_rentals"), 2).cast(MEASURE_TYPE)
    ranked = country_totals.select(
        position(desc("total_revenue"), "country").alias("pos"),
        "*",
        avg_basket.alias("avg_basket"),
    )
    return ranked.withColumn("in_chart", col("pos") <= top_n)


def compute_historical_revenue(star: StarSchema) -> DataFrame:
    """Aggregate revenue by the country stored on each fact, with current-version subtotals."""
    current_flags = star.dim_customer.select("customer_key", "is_current")
    version_totals = _aggregate_by_customer_version(star).join(
        current_flags, "customer_key"
    )
    is_current = col("is_current")
    return version_totals.groupBy(_country_column()).agg(
        *sum_measures("total_revenue"),
        count("*").alias("nb_versions"),
        or_zero(F.sum(when(is_current, col("total_revenue")))).alias("current_revenue"),
        F.sum(when(is_current, col("nb_rentals")).otherwise(0)).alias(
            "current_rentals"
        ),
    )


def category_cells(star: StarSchema, current_only: bool = True) -> DataFrame:
    """Aggregate rentals and revenue for each country and category pair that has facts.

    If ``current_only`` is false, facts of expired customer versions are included under the country
    of that version.
    """
    if not current_only:
        return star.fact_rental.groupBy(_country_column(), "category").agg(
            nb_rentals(), total_revenue()
        )
    version_totals = _filter_current_versions(
        _aggregate_by_customer_version(star, "category"), star
    )
    return version_totals.groupBy(_country_column(), "category").agg(
        *reversed(sum_measures("total_revenue"))
    )


def compute_historical_cells(star: StarSchema) -> DataFrame:
    """Aggregate all facts by their customer version's country and by category, with audit counts.

    ``adopted`` counts facts imported from another warehouse, ``unreturned`` those whose copy had
    not been returned at load time, and ``current_rentals`` those shown on the dashboard.
    """
    is_adopted = isnull("payment_id").alias("is_adopted")
    version_totals = _aggregate_by_customer_version(
        star, "category", "is_returned", is_adopted
    )
    current_flags = star.dim_customer.select("customer_key", "is_current")
    conditions = {
        "adopted": col("is_adopted"),
        "unreturned": ~col("is_returned"),
        "current_rentals": col("is_current"),
    }
    audit_counts = (
        F.sum(when(condition, col("facts")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    *amount_sums, rental_count = sum_measures("total_revenue", "total_late_fees")
    grouped = version_totals.join(current_flags, "customer_key").groupBy(
        _country_column(), "category"
    )
    return grouped.agg(rental_count, *amount_sums, *audit_counts)


def get_top_categories(cells: DataFrame) -> DataFrame:
    """Return each country's most rented category and all its categories by descending rentals."""
    entry = struct("category", "nb_rentals", "total_revenue")
    breakdown = ordered_list(entry, -col("nb_rentals"), "category").alias(
        "all_categories"
    )
    top_entry = col("all_categories")[0]
    return (
        cells.groupBy("country")
        .agg(breakdown)
        .select(
            "country",
            top_entry["category"].alias("top_category"),
            top_entry["nb_rentals"].alias("top_rentals"),
            "all_categories",
        )
    )


def list_favourite_categories(
    cells: DataFrame, limit: int = MAX_LISTED_COUNTRIES
) -> DataFrame:
    """Return the top category and total revenue of the first ``limit`` countries by name."""
    summary = cells.groupBy("country").agg(
        min_by("category", struct(-col("nb_rentals"), "category")).alias(
            "top_category"
        ),
        F.max("nb_rentals").alias("top_rentals"),
        total("total_revenue").alias("total_revenue"),
    )
    return summary.orderBy("country").limit(limit)


def get_top_countries_by_rentals(
    cells: DataFrame, top_n: int = MAX_CHART_COUNTRIES
) -> DataFrame:
    """Return the ``top_n`` countries by rental count."""
    totals = cells.groupBy("country").agg(F.sum("nb_rentals").alias("total_rentals"))
    ranked = totals.select(position(desc("total_rentals"), "country").alias("pos"), "*")
    return ranked.where(col("pos") <= top_n)


def build_heatmap(cells: DataFrame, top_n: int = MAX_CHART_COUNTRIES) -> DataFrame:
    """Build a category heatmap of the top countries by rentals, normalised by the global maximum."""
    pos = dense_rank().over(Window.orderBy(desc("row_total"), "country")).cast("bigint")
    heatmap = _build_rentals_grid(cells).select(
        pos.alias("pos"),
        "country",
        "category",
        "rentals",
        "row_total",
        (col("rentals") / global_aggregate(F.max("rentals"))).alias("intensity"),
    )
    return heatmap.where(col("pos") <= top_n)


def compute_association(cells: DataFrame) -> DataFrame:
    """Compute the lift of each country and category pair, and the overall Cramér's V."""
    grand_total = global_aggregate(F.sum("rentals"))
    column_total = F.sum("rentals").over(Window.partitionBy("category"))
    contingency_table = _build_rentals_grid(cells).withColumn(
        "expected", col("row_total").cast("double") * column_total / grand_total
    )
    observed = col("rentals")
    expected = col("expected")
    chi_squared = global_aggregate(F.sum((observed - expected) ** 2 / expected))
    min_dimension = least(
        count("*").over(Window.partitionBy("country")),
        count("*").over(Window.partitionBy("category")),
    )
    return contingency_table.select(
        "country",
        "category",
        observed.alias("observed"),
        "expected",
        (observed / expected).alias("lift"),
        sqrt(try_divide(chi_squared, grand_total * (min_dimension - 1))).alias(
            "cramers_v"
        ),
    )


def _aggregate_by_customer_version(
    star: StarSchema, *extra_keys: Column | str
) -> DataFrame:
    """Pre-aggregate facts by customer version to avoid join skew from the walk-in account."""
    facts = force_reshuffle(star.fact_rental, ["customer_key"])
    return facts.groupBy("customer_key", "customer_country", *extra_keys).agg(
        total_revenue(), total_late_fees(), nb_rentals(), count("*").alias("facts")
    )


def _filter_current_versions(version_totals: DataFrame, star: StarSchema) -> DataFrame:
    expired_versions = star.dim_customer.where(~col("is_current"))
    return version_totals.join(expired_versions, "customer_key", "left_anti")


def _country_column() -> Column:
    return col("customer_country").alias("country")


def _build_rentals_grid(cells: DataFrame) -> DataFrame:
    return (
        fill_grid(cells, "country", "category", "nb_rentals")
        .withColumn("rentals", coalesce("nb_rentals", lit(0)))
        .withColumn("row_total", F.sum("rentals").over(Window.partitionBy("country")))
    )
