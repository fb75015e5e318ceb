"""Individual warehouse load steps, run against a directory of extracts.

Steps that write a table accept a ``warehouse_dir``, which defaults to a new scratch directory.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelmart.operators.loading import append_with_surrogate_keys
from reelmart.plans.load import load_warehouse
from reelmart.settings import (
    AS_OF,
    CALENDAR,
    MONTHLY_LOADS,
    RULES,
    DateRange,
    BusinessRules,
)
from reelmart.sources.entities import distinct_payments, copies_with_film
from reelmart.sources.extracts import read_extracts
from reelmart.sources.schemas import ID, INTEGER, columns
from reelmart.sources.scratch import new_scratch_path
from reelmart.sources.tables import Table
from reelmart.warehouse import corrections, dimensions, facts, history
from reelmart.warehouse.storage import open_warehouse

PAYMENT_KEYS_SCHEMA = columns(
    payment_id=ID, rental_id=ID, batch_no=INTEGER, rental_key=ID
)


def dim_film_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the film dimension and return it: one row per film and category."""
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.load_films(read_extracts(spark, source_dir).films)
    return warehouse.dim_film.read()


def dim_store_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the store dimension and return it: one row per store with an address and a manager."""
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.load_stores(read_extracts(spark, source_dir))
    return warehouse.dim_store.read()


def customer_segments(
    spark: SparkSession, source_dir: str, rules: BusinessRules = RULES
) -> DataFrame:
    """Return each customer's location, lifetime rental count and loyalty segment."""
    return dimensions.build_customer_snapshot(read_extracts(spark, source_dir), rules)


def dim_customer_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    load_range: DateRange = MONTHLY_LOADS,
) -> DataFrame:
    """Backfill the customer dimension as if it had been loaded monthly, and return it."""
    table = open_warehouse(spark, warehouse_dir).dim_customer
    history.backfill_customers(read_extracts(spark, source_dir), table, *load_range)
    return table.read()


def surrogate_keys(
    spark: SparkSession,
    source_dir: str,
    batch_starts: Sequence[date] = (date(2006, 1, 1),),
) -> DataFrame:
    """Assign surrogate keys to rental payments in batches, continuing from the highest stored key.

    Each date in ``batch_starts`` is the inclusive lower bound on payment date for a new batch.
    """
    batch_no = sum(
        ((col("payment_date") >= day).cast("int") for day in batch_starts), lit(1)
    )
    source = read_extracts(spark, source_dir)
    payments = distinct_payments(
        source, "rental_id", batch_no.alias("batch_no")
    ).dropna()
    table = Table(
        spark,
        new_scratch_path(spark, "payment_keys"),
        PAYMENT_KEYS_SCHEMA,
        "rental_key",
    )
    for batch in range(1, len(batch_starts) + 2):
        append_with_surrogate_keys(
            table, payments.where(col("batch_no") == batch), facts.FACT_SORT_COLUMNS
        )
    return table.read()


def paid_rental_measures(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    rules: BusinessRules = RULES,
) -> DataFrame:
    """Return one row per rental payment, with the rental's actual duration and late fee."""
    source = read_extracts(spark, source_dir)
    paid_rentals = facts.paid_rentals(source)
    return facts.select_payment_measures(
        facts.compute_rental_measures(
            paid_rentals, copies_with_film(source), as_of, rules
        )
    )


def fact_rental_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Load the dimensions, then the facts, and return the facts: one row per payment."""
    source = read_extracts(spark, source_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.load_dimensions(source, as_of, CALENDAR)
    warehouse.load_facts(source, as_of)
    return warehouse.fact_rental.read().drop("customer_country", "rental_year")


def warehouse_restate(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    old_rules: BusinessRules = RULES,
    new_rules: BusinessRules = BusinessRules(
        Decimal("1.50"), regular_from=6, loyal_from=20
    ),
    as_of: date = AS_OF,
) -> DataFrame:
    """Load with the old rules, restate with the new rules a day later, and return the comparison."""
    source = read_extracts(spark, source_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    load_warehouse(source, warehouse, as_of, rules=old_rules)
    before = warehouse.star()
    corrections.restate(warehouse, source, new_rules, as_of + timedelta(days=1))
    return corrections.compare_restatement(before, warehouse.star())
