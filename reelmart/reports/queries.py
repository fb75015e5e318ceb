"""Back-office report queries that run on a directory of extracts.

Each report covers all customers, copies or stores. Filter the result to look up a single one.
"""

from datetime import date, datetime, time
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from reelmart.reports import accounts, directories, sales, stock
from reelmart.reports.settlement import BucketedTables
from reelmart.settings import AS_OF, CALENDAR, DateRange
from reelmart.sources.extracts import read_extracts
from reelmart.sources.scratch import resolve_output_path


def customer_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer directory, with addresses and account status."""
    return directories.customers(read_extracts(spark, source_dir))


def staff_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the staff directory, with addresses."""
    return directories.staff(read_extracts(spark, source_dir))


def sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total sales by the store that owns the rented copy."""
    return sales.by_store(read_extracts(spark, source_dir))


def sales_by_film_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total sales per film category, counting a film in all of its categories."""
    return sales.by_category(read_extracts(spark, source_dir))


def rewards_report(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    min_purchases: int = 3,
    min_amount: Decimal = Decimal("20.00"),
) -> DataFrame:
    """Return customers whose payment count and total last month qualify them for a reward."""
    return accounts.reward_eligible_customers(
        read_extracts(spark, source_dir), as_of, min_purchases, min_amount
    )


def customer_balance(
    spark: SparkSession, source_dir: str, effective: datetime = datetime(2006, 1, 1)
) -> DataFrame:
    """Return each customer's balance as of ``effective``."""
    return accounts.balances(read_extracts(spark, source_dir), effective)


def receivables_aging(
    spark: SparkSession,
    source_dir: str,
    effective: datetime = datetime.combine(AS_OF, time()),
) -> DataFrame:
    """Return each customer's balance as of ``effective``, split by the age of unpaid rentals."""
    return accounts.aged_receivables(read_extracts(spark, source_dir), effective)


def customer_monthly_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's monthly charges, payments and closing balance."""
    return accounts.monthly_statements(read_extracts(spark, source_dir))


def rental_settlement(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write bucketed rentals and payments, and report if and when each rental was paid in full."""
    tables = BucketedTables(spark, resolve_output_path(spark, output_dir, "matched"))
    tables.store(read_extracts(spark, source_dir))
    return tables.settlement()


def replacement_charges(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return rentals overdue long enough to incur the film's replacement cost."""
    return accounts.lost_copy_charges(read_extracts(spark, source_dir), as_of)


def overdue_rentals(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the stores' call list of overdue open rentals, with customer contact details."""
    return accounts.overdue_call_list(read_extracts(spark, source_dir), as_of)


def double_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rentals with duplicate charges, and the refund still due on each."""
    return accounts.duplicate_charges(read_extracts(spark, source_dir))


def inventory_in_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return whether each copy is in stock."""
    return stock.shelf_status(read_extracts(spark, source_dir)).select(
        "inventory_id", "in_stock"
    )


def film_in_stock(
    spark: SparkSession,
    source_dir: str,
    film_id: int | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """Return in-stock copies with counts per film and store, optionally filtered by either."""
    return stock.copies_by_film(
        read_extracts(spark, source_dir), True, film_id, store_id
    )


def film_not_in_stock(
    spark: SparkSession,
    source_dir: str,
    film_id: int | None = None,
    store_id: int | None = None,
) -> DataFrame:
    """Return rented-out copies with counts per film and store, optionally filtered by either."""
    return stock.copies_by_film(
        read_extracts(spark, source_dir), False, film_id, store_id
    )


def inventory_held_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer holding each copy and the copy's number of open rentals."""
    return stock.holders(read_extracts(spark, source_dir))


def stock_turnover(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF, days: int = 90
) -> DataFrame:
    """Return recent rentals per copy by film and store, to guide purchases and transfers."""
    return stock.turnover(read_extracts(spark, source_dir), as_of, days)


def overlapping_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rentals that started while the same copy was still recorded as rented out."""
    return stock.find_overlapping_rentals(read_extracts(spark, source_dir))


def store_daily_utilisation(
    spark: SparkSession, source_dir: str, calendar: DateRange = CALENDAR
) -> DataFrame:
    """Return the fraction of each store's copies rented out on each day."""
    return stock.daily_utilisation(read_extracts(spark, source_dir), calendar)
