"""Customer account reports: balances, receivables, charges and rewards.

Overdue fees are charged to an account only once the copy is returned, unlike the warehouse's late
fee, which accrues while the rental is open. Payments are credited to the paying customer, whether
or not they reference a rental.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from reelmart.functions.dates import days_between, month_start
from reelmart.functions.money import MEASURE_TYPE, TOTAL_TYPE, or_zero
from reelmart.functions.rentals import days_kept, late_fee
from reelmart.functions.text import full_name
from reelmart.operators.joins import HotKeys
from reelmart.operators.ordering import with_preceding_sums
from reelmart.sources.entities import distinct_payments, film_rentals
from reelmart.sources.extracts import Source

# A copy counts as lost once it is overdue by more than this many rental periods.
LOST_AFTER_RENTAL_PERIODS = 2

# Maximum age in days of each aging bracket. Older unpaid charges fall into "due_over_90".
AGE_BRACKETS = {"due_0_30": 30, "due_31_60": 60, "due_61_90": 90}
# Time granularities of ``balance_steps``, each mapped to the period that one step array covers.
STEP_UNITS = {"day": None, "minute": "day", "microsecond": "minute"}

_OLDEST_BRACKET = "due_over_90"
_POSTING_COLUMNS = ("rent_fees", "overdue_fees", "payments")


def balances(source: Source, effective: datetime) -> DataFrame:
    """Return each customer's fees, payments and balance as of ``effective``.

    A rental's overdue fee counts in full even if the copy was returned after ``effective``.
    """
    cutoff = lit(effective.isoformat()).cast("timestamp_ntz")
    totals = (
        postings(source)
        .where(col("posted_at") <= cutoff)
        .groupBy("customer_id")
        .agg(*(F.sum(name).alias(name) for name in _POSTING_COLUMNS))
    )
    balance = col("rent_fees") + col("overdue_fees") - col("payments")
    return (
        source.customers.join(totals, "customer_id", "left")
        .select(
            "customer_id", *(or_zero(name).alias(name) for name in _POSTING_COLUMNS)
        )
        .withColumn("balance", balance.cast(TOTAL_TYPE))
    )


def balance_steps(source: Source) -> dict[str, DataFrame]:
    """Return running totals per customer and ``period``, keyed by time unit.

    Each row holds parallel arrays of time offsets and totals. A point-in-time balance takes three
    lookups: the preceding days, that day's preceding minutes, and that minute's postings. Each
    array covers a single period, which bounds its size even for the walk-in account.
    """
    change = coalesce(col("rent_fees") + col("overdue_fees"), -col("payments"))
    grouped_postings = postings(source).groupBy("customer_id", "posted_at")
    changes = grouped_postings.agg(F.sum(change).alias("change"))
    running_total = F.sum("change").over(
        Window.partitionBy("customer_id", "period").orderBy("moment")
    )
    sorted_steps = sort_array(collect_list(struct("moment", "total")))
    steps = struct(
        sorted_steps["moment"].alias("moments"), sorted_steps["total"].alias("totals")
    )

    def build_steps(unit: str) -> DataFrame:
        period, time_offset = map(expr, period_and_moment(unit, "posted_at"))
        return (
            changes.groupBy(
                "customer_id", period.alias("period"), time_offset.alias("moment")
            )
            .agg(F.sum("change").alias("change"))
            .withColumn("total", running_total.cast(TOTAL_TYPE))
            .groupBy("customer_id", "period")
            .agg(steps.alias("steps"))
        )

    return {unit: build_steps(unit) for unit in STEP_UNITS}


def period_and_moment(unit: str, timestamp: str) -> tuple[str, str]:
    """Return SQL expressions for a timestamp's period and time offset in ``balance_steps``."""
    return tuple(
        (
            f"timestampdiff({diff_unit}, TIMESTAMP_NTZ '0001-01-01', {timestamp})"
            if diff_unit
            else "0L"
        )
        for diff_unit in (STEP_UNITS[unit], unit)
    )


def aged_receivables(source: Source, effective: datetime) -> DataFrame:
    """Return each customer's balance as of ``effective``, split by the age of unpaid rentals.

    Payments settle the oldest charges first (FIFO), regardless of the rental they reference. Any
    balance outside the aging brackets, such as credit, is ``unallocated``. The running sum is
    computed in chunks to avoid processing the whole walk-in account in a single task.
    """
    cutoff = lit(effective.isoformat()).cast("timestamp_ntz")
    charge = col("rent_fees") + col("overdue_fees")
    # Payments have a null charge date, so they sort before all charges.
    entries = (
        postings(source)
        .where(col("posted_at") <= cutoff)
        .select(
            "customer_id",
            when(charge.isNotNull(), col("posted_at")).alias("charged_at"),
            "posting_id",
            coalesce(charge, -col("payments")).alias("change"),
        )
    )
    change = col("change")
    age = days_between("charged_at", cutoff)
    running_totals = with_preceding_sums(
        entries, ["customer_id"], ["charged_at", "posting_id"], owed=change
    )
    unpaid = greatest(least(col("owed") + change, change), lit(0))
    bracket_cases = (
        when(age <= max_days, name) for name, max_days in AGE_BRACKETS.items()
    )
    bracket = coalesce(*bracket_cases, lit(_OLDEST_BRACKET))
    brackets = [*AGE_BRACKETS, _OLDEST_BRACKET]
    is_due = isnotnull("charged_at") & (unpaid > 0)
    totals = running_totals.groupBy("customer_id").agg(
        F.sum(change).alias("balance"),
        *(
            F.sum(when(is_due & (bracket == name), unpaid)).alias(name)
            for name in brackets
        ),
        F.min(when(is_due, to_date("charged_at"))).alias("oldest_unpaid_date"),
    )
    return source.customers.join(totals, "customer_id", "left").select(
        "customer_id",
        *(or_zero(name).alias(name) for name in ("balance", *brackets)),
        (or_zero("balance") - sum(map(or_zero, brackets)))
        .cast(TOTAL_TYPE)
        .alias("unallocated"),
        "oldest_unpaid_date",
    )


def monthly_statements(source: Source) -> DataFrame:
    """Return each customer's charges, payments and closing balance per month with activity."""
    monthly_totals = (
        postings(source)
        .groupBy("customer_id", month_start("posted_at").alias("month_start"))
        .agg(
            or_zero(F.sum("rent_fees") + F.sum("overdue_fees")).alias("charges"),
            or_zero(F.sum("payments")).alias("payments"),
        )
        .join(source.customers.select("customer_id"), "customer_id")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    closing_balance = F.sum(col("charges") - col("payments")).over(customer_window)
    return monthly_totals.withColumn(
        "closing_balance", closing_balance.cast(TOTAL_TYPE)
    )


def postings(source: Source) -> DataFrame:
    """Return one ledger entry per rental of a known film, with its fees, and one per payment."""
    overdue_fees = late_fee(
        days_between("rental_date", "return_date"), col("allowed_days")
    )
    charges = film_rentals(source, "customer_id", "rental_date", "return_date").select(
        "customer_id",
        col("rental_id").alias("posting_id"),
        col("rental_date").alias("posted_at"),
        col("rental_rate").alias("rent_fees"),
        overdue_fees.alias("overdue_fees"),
    )
    payments = distinct_payments(
        source,
        "customer_id",
        col("payment_date").alias("posted_at"),
        col("amount").alias("payments"),
    ).withColumnRenamed("payment_id", "posting_id")
    return charges.unionByName(payments, allowMissingColumns=True)


def last_month_spending(source: Source, as_of: date) -> DataFrame:
    """Return each payer's ``purchases`` and total ``amount`` for the month before ``as_of``."""
    this_month = as_of.replace(day=1)
    last_month = (this_month - timedelta(days=1)).replace(day=1)
    return (
        distinct_payments(source, "customer_id", "amount", "payment_date")
        .where((col("payment_date") >= last_month) & (col("payment_date") < this_month))
        .groupBy("customer_id")
        .agg(count("*").alias("purchases"), F.sum("amount").alias("amount"))
    )


def reward_eligible_customers(
    source: Source, as_of: date, min_purchases: int, min_amount: Decimal
) -> DataFrame:
    """Return customers whose payments exceeded both thresholds in the month before ``as_of``.

    ``count_rewardees`` also counts qualifying payers whose account no longer exists.
    """
    if min_purchases <= 0 or min_amount <= 0:
        raise ValueError("both reward thresholds must be above zero")
    eligible_payers = last_month_spending(source, as_of).where(
        (col("purchases") > min_purchases) & (col("amount") > min_amount)
    )
    return source.customers.join(
        eligible_payers, "customer_id", "left_semi"
    ).withColumn("count_rewardees", eligible_payers.agg(count("*")).scalar())


def lost_copy_charges(source: Source, as_of: date) -> DataFrame:
    """Return rentals overdue long enough to incur the film's replacement cost."""
    allowed_days = col("allowed_days").cast("bigint")
    overdue_days = days_kept(as_of) - allowed_days
    return (
        film_rentals(source, "customer_id", "rental_date", "return_date")
        .where(overdue_days > allowed_days * LOST_AFTER_RENTAL_PERIODS)
        .select(
            "rental_id",
            "customer_id",
            "store_id",
            "film_id",
            col("return_date").isNotNull().alias("is_returned"),
            overdue_days.alias("overdue_days"),
            col("replacement_cost").cast(MEASURE_TYPE).alias("charge"),
        )
    )


def overdue_call_list(source: Source, as_of: date) -> DataFrame:
    """Return overdue open rentals with the accrued late fee and, if known, contact details."""
    contacts = source.customers.join(source.addresses, "address_id", "left").select(
        "customer_id", full_name().alias("name"), "phone"
    )
    rental_days = days_kept(as_of)
    allowed_days = col("allowed_days")
    is_open = isnull("return_date")
    rentals = film_rentals(source, "customer_id", "rental_date", "return_date")
    hot_keys = HotKeys.of(source.rentals.where(is_open), "customer_id")
    return hot_keys.join(
        rentals.where(is_open & (rental_days > allowed_days)),
        contacts,
        "rental_id",
        "left",
    ).select(
        "rental_id",
        "store_id",
        "customer_id",
        "name",
        "phone",
        "title",
        (rental_days - allowed_days).alias("overdue_days"),
        late_fee(rental_days, allowed_days).alias("late_fee"),
    )


def duplicate_charges(source: Source) -> DataFrame:
    """Return rentals charged the same amount more than once in a day, with the refund still due."""
    amount = col("amount")
    payment_count = col("count")
    duplicate_count = when(amount > 0, payment_count - 1)
    refund_due = greatest(col("overcharged") - col("refunded"), lit(0))
    return (
        distinct_payments(
            source, "rental_id", "amount", to_date("payment_date").alias("day")
        )
        .where(col("rental_id").isNotNull())
        .groupBy("rental_id", "amount", "day")
        .count()
        .where((payment_count > 1) | (amount < 0))
        .groupBy("rental_id")
        .agg(
            F.sum(duplicate_count).alias("surplus_payments"),
            or_zero(F.sum(duplicate_count * amount)).alias("overcharged"),
            or_zero(F.sum(when(amount < 0, -amount * payment_count))).alias("refunded"),
        )
        .where(col("surplus_payments") > 0)
        .withColumn("owed", refund_due.cast(TOTAL_TYPE))
    )
