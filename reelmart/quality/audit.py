"""Warehouse audits: referential integrity, key uniqueness and payment reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from reelmart.functions.dates import month_start
from reelmart.functions.money import total
from reelmart.functions.rentals import main_category
from reelmart.operators.joins import HotKeys
from reelmart.quality.checks import build_finding
from reelmart.sources.entities import (
    distinct_payments,
    distinct_rentals,
    stores_with_manager,
    join_address,
)
from reelmart.sources.extracts import Source
from reelmart.sources.scratch import materialize
from reelmart.warehouse.schemas import PRIMARY_KEYS
from reelmart.warehouse.star import StarSchema

DIMENSION_KEYS = {
    name: key for name, key in PRIMARY_KEYS.items() if name != "fact_rental"
}
LOADED = "loaded"


def audit_warehouse_integrity(star: StarSchema) -> DataFrame:
    """Count foreign key violations, duplicate keys, and facts that reports omit or double-count.

    Three rules can report violations after a correct load. ``date_key`` counts facts outside the
    date dimension, which monthly reports omit. ``closed_version`` counts facts on expired customer
    versions, which country reports omit. ``repeated_rental`` counts additional payments that cause
    a rental to be counted more than once.
    """
    tables = star._asdict()
    count = col("count")

    def count_facts_by(key: str) -> DataFrame:
        return star.fact_rental.groupBy(key).count()

    expired = star.dim_customer.where(~col("is_current"))
    current_counts = star.dim_customer.groupBy("customer_id").agg(
        count_if("is_current").alias("count")
    )
    facts_on_expired = count_facts_by("customer_key").join(
        expired, "customer_key", "left_semi"
    )
    findings = [
        build_finding(
            facts_on_expired, "fact_rental", "closed_version", violations=count
        ),
        build_finding(
            count_facts_by("rental_id"),
            "fact_rental",
            "repeated_rental",
            violations=count - 1,
        ),
        build_finding(
            current_counts.where(count != 1),
            "dim_customer",
            "one_current",
            violations=lit(1),
        ),
    ]
    for name, key in DIMENSION_KEYS.items():
        orphan_counts = count_facts_by(key).join(tables[name], key, "left_anti")
        findings.append(
            build_finding(orphan_counts, "fact_rental", key, violations=count)
        )
    for name, key in PRIMARY_KEYS.items():
        key_counts = tables[name].groupBy(key).count()
        findings.append(
            build_finding(key_counts, name, "primary_key", violations=count - 1)
        )
    return reduce(DataFrame.union, findings)


def reconcile_payments(source: Source) -> tuple[DataFrame, DataFrame]:
    """Return payment totals by month and outcome, and the payments excluded from the warehouse.

    Both come from one pass over ``payment_outcomes``: loaded payments are aggregated immediately,
    and only excluded payments keep row-level detail.
    """
    payment = struct("payment_id", "rental_id", "payment_date", "amount")
    aggregated = materialize(
        payment_outcomes(source)
        .groupBy(
            month_start("payment_date").alias("month_start"),
            "outcome",
            when(col("outcome") != LOADED, payment).alias("payment"),
        )
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amounts"))
    )
    by_month = aggregated.groupBy("month_start", "outcome").agg(
        F.sum("payments").alias("nb_payments"), total("amounts").alias("total_amount")
    )
    return by_month, aggregated.where(col("outcome") != LOADED).select(
        "payment.*", "outcome"
    )


def payment_outcomes(source: Source) -> DataFrame:
    """Label each payment with the first reason a load would skip it, or ``loaded`` if none."""
    present = lit(True)
    films = source.films.select("film_id", main_category(), present.alias("has_film"))
    stores = stores_with_manager(source).select("store_id", present.alias("has_store"))
    customers = join_address(source.customers, source).select(
        "customer_id", present.alias("has_customer")
    )
    inventory = (
        source.inventory.withColumn("has_copy", present)
        .join(films, "film_id", "left")
        .join(stores, "store_id", "left")
    )
    null_checks = {
        "unknown_copy": "has_copy",
        "unknown_film": "has_film",
        "no_category": "category",
        "no_customer": "has_customer",
        "no_store": "has_store",
    }
    reasons = (
        when(col(column).isNull(), reason) for reason, column in null_checks.items()
    )
    hot_customers = HotKeys.of(source.rentals, "customer_id")
    rentals = distinct_rentals(source, "inventory_id", "customer_id")
    rentals = rentals.join(inventory, "inventory_id", "left")
    rentals = hot_customers.join(rentals, customers, "rental_id", "left")
    outcomes = rentals.select(
        "rental_id", coalesce(*reasons, lit(LOADED)).alias("outcome")
    )
    payments = distinct_payments(source, "rental_id", "payment_date", "amount")
    hot_rentals = HotKeys.of(source.payments, "rental_id")
    joined = hot_rentals.join(payments, outcomes, "payment_id", "left")
    unmatched_reason = when(col("rental_id").isNull(), "no_rental").otherwise(
        "unknown_rental"
    )
    return joined.withColumn("outcome", coalesce("outcome", unmatched_reason))
