"""Corrections to a loaded warehouse: restatement under new rules and erasure of former customers."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, zeroifnull

from reelmart.functions.money import or_zero
from reelmart.functions.rentals import late_fee
from reelmart.operators.joins import HotKeys
from reelmart.operators.loading import LoadCounts, merge_scd2
from reelmart.settings import BusinessRules
from reelmart.sources.extracts import Source
from reelmart.sources.scratch import materialize_with_metrics, temporary_folder
from reelmart.sources.tables import Table
from reelmart.warehouse.dimensions import with_segment
from reelmart.warehouse.star import StarSchema
from reelmart.warehouse.storage import Warehouse

log = logging.getLogger(__name__)


def restate(
    warehouse: Warehouse, source: Source, rules: BusinessRules, as_of: date
) -> dict[str, LoadCounts]:
    """Recompute stored late fees and segments under new rules. The operation is idempotent.

    Fees are derived from the fact's stored duration and its film's stored rental period. A customer
    whose segment changes gets a new SCD2 version on ``as_of``; existing facts keep the old version.
    """
    current_customers = warehouse.dim_customer.read().where("is_current")
    snapshot = with_segment(current_customers, source, rules)
    customer_counts = merge_scd2(
        warehouse.dim_customer, snapshot, "customer_id", ["segment"], as_of
    )

    facts = warehouse.fact_rental.read()
    rental_periods = warehouse.dim_film.read().selectExpr(
        "film_key", "rental_duration AS allowed"
    )
    new_fee = late_fee(col("rental_duration"), col("allowed"), rules)
    joined = HotKeys.of(facts, "film_key").join(facts, rental_periods, "rental_key")
    restated = joined.where(new_fee != col("late_fee")).withColumn("late_fee", new_fee)
    return {
        "dim_customer": customer_counts,
        "fact_rental": _overwrite(warehouse.fact_rental, restated),
    }


def compare_restatement(before: StarSchema, after: StarSchema) -> DataFrame:
    """Compare each customer's segment and total late fees between two snapshots of a warehouse."""
    old_fees = before.fact_rental.select("rental_key", col("late_fee").alias("old_fee"))
    fees = (
        after.fact_rental.join(old_fees, "rental_key")
        .groupBy("customer_id")
        .agg(
            F.sum("old_fee").alias("old_late_fees"),
            F.sum("late_fee").alias("new_late_fees"),
            count_if(col("late_fee") != col("old_fee")).alias("restated_facts"),
        )
    )
    old_customers, new_customers = (
        star.dim_customer.where("is_current") for star in (before, after)
    )
    return (
        old_customers.select("customer_id", col("segment").alias("old_segment"))
        .join(new_customers, "customer_id")
        .join(fees, "customer_id", "left")
        .select(
            "customer_id",
            "old_segment",
            col("segment").alias("new_segment"),
            col("date_from").alias("version_from"),
            *(or_zero(name).alias(name) for name in ("old_late_fees", "new_late_fees")),
            zeroifnull("restated_facts").alias("restated_facts"),
        )
    )


def get_deleted_customer_ids(source: Source) -> DataFrame:
    """Return the ids of customers deleted from the source and not recreated since."""
    deleted_ids = (
        source.customer_history.where("op = 'delete'").select("customer_id").distinct()
    )
    return deleted_ids.join(source.customers, "customer_id", "left_anti")


def erase(
    warehouse: Warehouse, customers: DataFrame, as_of: date
) -> tuple[LoadCounts, list[str]]:
    """Redact the given customers' names and emails in all versions and expire the current version.

    Keys and facts are unchanged. Superseded files written by this run are deleted. Those from
    earlier runs are returned instead: the erasure is complete once the caller has removed them.
    """
    table = warehouse.dim_customer
    end_date = when(col("is_current"), lit(as_of - timedelta(days=1)))
    updates = {
        "first_name": lit(""),
        "last_name": lit(""),
        "email": lit(None).cast("string"),
        "is_current": lit(False),
        "date_to": end_date.otherwise(col("date_to")),
    }
    versions = table.read().join(customers, "customer_id", "left_semi")
    pending = versions.where(struct(*updates) != struct(*updates.values()))
    counts = _overwrite(table, pending.withColumns(updates))
    unpurged_files = table.purge()
    if unpurged_files:
        log.warning(
            "%d files of earlier runs may still hold erased details",
            len(unpurged_files),
        )
    return counts, unpurged_files


def _overwrite(table: Table, updates: DataFrame) -> LoadCounts:
    with temporary_folder(table.spark) as folder:
        updates, row_count = materialize_with_metrics(
            updates, count("*"), folder=folder
        )
        if row_count:
            table.merge(updates, table.key)
    return LoadCounts(changed=row_count)
