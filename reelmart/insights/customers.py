"""Customer cohort retention and household resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
)

from reelmart.functions.dates import month_index, month_start
from reelmart.operators.graphs import components
from reelmart.operators.joins import join_summary
from reelmart.sources.extracts import Source


def compute_cohort_retention(source: Source) -> DataFrame:
    """Compute monthly retention rates for customer cohorts defined by first rental month."""
    active_months = (
        source.rentals.groupBy("customer_id")
        .agg(collect_set(month_start("rental_date")).alias("months"))
        .join(source.customers.select("customer_id"), "customer_id")
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def resolve_households(source: Source) -> DataFrame:
    """Find households as connected components of accounts sharing an address, email or phone.

    A household's id is its lowest customer id. An unlinked account forms its own household.
    """
    component_roots = components(_build_contact_edges(source)).toDF(
        "customer_id", "household_id"
    )
    non_root_counts = component_roots.groupBy("household_id").count()
    accounts = source.customers.join(component_roots, "customer_id", "left").select(
        "customer_id", coalesce("household_id", "customer_id").alias("household_id")
    )
    return join_summary(accounts, non_root_counts, ["household_id"], "left").select(
        "customer_id",
        "household_id",
        (coalesce("count", lit(0)) + 1).alias("household_size"),
    )


def _build_contact_edges(source: Source) -> DataFrame:
    """Build edges from each customer (``node``) to their non-empty contact details (``group``)."""
    contact_columns = {
        "address": col("address_id").cast("string"),
        "email": lower(trim("email")),
        "phone": regexp_replace("phone", "[^0-9]", ""),
    }
    match_keys = (
        concat(lit(kind), nullif(column, lit("")))
        for kind, column in contact_columns.items()
    )
    return (
        source.customers.join(source.addresses, "address_id", "left")
        .select(
            col("customer_id").alias("node"), explode(array(*match_keys)).alias("group")
        )
        .where(col("group").isNotNull())
    )
