"""Build rental facts from rentals and payments.

The grain is one row per payment: a rental paid twice produces two facts, each with the rental's
full duration and late fee, and an unpaid rental produces none. Rentals are shuffled at most three
times: by rental id, for both deduplication and the payments join, then by inventory id and by
customer id. Rentals with very many payments are salted. The other two joins read directly from
shuffles, so adaptive query execution can split skewed keys such as the walk-in account or a hit film.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, to_date

from reelmart.functions.dates import date_key
from reelmart.functions.money import MEASURE_TYPE, TOTAL_TYPE, total
from reelmart.functions.rentals import days_kept, late_fee
from reelmart.operators.joins import SALT, HotKeys, join_summary
from reelmart.settings import RULES, BusinessRules
from reelmart.sources.entities import (
    distinct_payments,
    copies_with_film,
    stores_with_manager,
    join_address,
)
from reelmart.sources.extracts import Source
from reelmart.sources.pruning import build_id_range_filter
from reelmart.warehouse.schemas import FACT_RENTAL

FACT_SORT_COLUMNS = ("rental_id", "payment_id")
RETURN_MEASURES = ("rental_duration", "late_fee", "is_returned")

_DATE_COLUMNS = ("rental_date", "return_date")
_RENTAL_COLUMNS = ("inventory_id", "customer_id", *_DATE_COLUMNS)


class Lookups(NamedTuple):
    """Lookup tables of the copies and customers a fact can reference, with the columns joined onto it."""

    copies: DataFrame
    customers: DataFrame


def build_stored_lookups(
    source: Source, dim_film: DataFrame, dim_customer: DataFrame, dim_store: DataFrame
) -> Lookups:
    """Build surrogate key lookups for the film's main category, store and current customer version."""
    return _build_surrogate_key_lookups(
        copies_with_film(source).drop("category"), dim_film, dim_customer, dim_store
    )


def build_dimension_lookups(
    inventory: DataFrame,
    dim_film: DataFrame,
    dim_customer: DataFrame,
    dim_store: DataFrame,
) -> Lookups:
    """Like ``build_stored_lookups``, but use stored rental periods, for loads without the full catalogue."""
    copies = inventory.select("inventory_id", "film_id", "store_id")
    allowed_days = F.max("rental_duration").alias("allowed_days")
    return _build_surrogate_key_lookups(
        copies, dim_film, dim_customer, dim_store, allowed_days
    )


def build_source_lookups(source: Source) -> Lookups:
    """Build lookups that match the same facts as an initial load, without needing stored dimensions."""
    copies = copies_with_film(source).where(col("category").isNotNull())
    customers = join_address(source.customers, source)
    return Lookups(
        copies.join(stores_with_manager(source).select("store_id"), "store_id"),
        _build_customer_lookup(
            customers.withColumn("customer_key", col("customer_id"))
        ),
    )


def filter_by_rental_year(source: Source, year: int) -> Source:
    """Filter the source to one year's rentals, using predicates that push down to the scans.

    Payments are filtered by those rentals' ids, since a payment can be dated in any year.
    """
    rental_date = col("rental_date")
    rentals = source.rentals.where(
        (rental_date >= date(year, 1, 1)) & (rental_date < date(year + 1, 1, 1))
    )
    payments = source.payments.where(build_id_range_filter(rentals, "rental_id"))
    return source.replace(rentals=rentals, payments=payments)


def get_distinct_rentals(source: Source) -> DataFrame:
    """Return deduplicated rentals with the columns needed to build facts."""
    return _deduplicate_rentals(source.rentals, "rental_id")


def paid_rentals(
    source: Source, narrow: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Join rentals to payments, returning one row per payment regardless of payer or amount.

    ``narrow`` can filter both inputs by ``rental_id`` before any other processing.
    """
    hot_keys = HotKeys.of(source.payments, "rental_id")
    payments = source.payments.select(
        "payment_id", "rental_id", col("amount").cast(MEASURE_TYPE)
    )
    salted_rentals = _deduplicate_rentals(
        hot_keys.repeat(narrow(source.rentals)), "rental_id", SALT
    )
    salted_payments = hot_keys.spread(narrow(payments).distinct(), "payment_id")
    return salted_payments.join(salted_rentals, ["rental_id", SALT]).drop(SALT)


def compute_rental_measures(
    rentals: DataFrame, copies: DataFrame, as_of: date, rules: BusinessRules = RULES
) -> DataFrame:
    """Join rentals to the given copies and compute their actual duration and late fee."""
    return with_measures(rentals.join(copies, "inventory_id"), as_of, rules)


def with_measures(
    rentals: DataFrame, as_of: date, rules: BusinessRules = RULES
) -> DataFrame:
    """Add the actual duration and late fee. ``rentals`` must have an ``allowed_days`` column."""
    duration_days = days_kept(as_of)
    return rentals.withColumns(
        {
            "date_key": date_key("rental_date"),
            "rental_year": F.year("rental_date"),
            "rental_duration": duration_days.cast(MEASURE_TYPE),
            "late_fee": late_fee(duration_days, col("allowed_days"), rules),
            "count_rental": lit(1),
            "is_returned": col("return_date").isNotNull(),
        }
    )


def select_payment_measures(rental_measures: DataFrame) -> DataFrame:
    """Select the extract's columns from paid rentals with computed measures."""
    return rental_measures.select(
        "payment_id",
        "rental_id",
        "inventory_id",
        "rental_date",
        "return_date",
        "customer_id",
        "store_id",
        "film_id",
        col("allowed_days").alias("std_duration"),
        "rental_rate",
        "amount",
        "is_returned",
        "rental_duration",
        "late_fee",
        "count_rental",
    )


def build_loadable_rentals(
    rentals: DataFrame, lookups: Lookups, as_of: date, rules: BusinessRules = RULES
) -> DataFrame:
    """Return the rentals that match the lookups, with the available fact columns."""
    return compute_fact_measures(
        match_rentals_to_lookups(rentals, lookups), as_of, rules
    )


def match_rentals_to_lookups(rentals: DataFrame, lookups: Lookups) -> DataFrame:
    """Join rentals to the lookups, casting timestamps to dates and deferring measures to keep rows small."""
    with_dates = rentals.withColumns({name: to_date(name) for name in _DATE_COLUMNS})
    joined = with_dates.join(lookups.copies, "inventory_id").join(
        lookups.customers, "customer_id"
    )
    output_columns = (*FACT_RENTAL.names, *_DATE_COLUMNS, "allowed_days")
    return joined.select([name for name in joined.columns if name in output_columns])


def compute_fact_measures(
    matched_rentals: DataFrame, as_of: date, rules: BusinessRules = RULES
) -> DataFrame:
    """Compute measures for matched rentals and select the available fact columns."""
    rental_measures = with_measures(matched_rentals, as_of, rules)
    return rental_measures.select(
        [name for name in rental_measures.columns if name in FACT_RENTAL.names]
    )


def build_rental_facts(
    source: Source, lookups: Lookups, as_of: date, rules: BusinessRules = RULES
) -> DataFrame:
    """Build all facts from the source, without assigning their own surrogate key."""
    return build_loadable_rentals(paid_rentals(source), lookups, as_of, rules)


def aggregate_facts_by_rental(
    source: Source, lookups: Lookups, as_of: date, rules: BusinessRules = RULES
) -> DataFrame:
    """Aggregate facts to one row per rental, with the fact count in ``count_rental``.

    Payments are summed before the join, so even a rental with very many of them is a single row.
    """
    payments_by_rental = distinct_payments(source, "rental_id", "amount").groupBy(
        "rental_id"
    )
    payments_by_rental = payments_by_rental.agg(
        total("amount").alias("amount"), count("*").alias("payments")
    )
    total_fees = (col("late_fee") * col("payments")).cast(TOTAL_TYPE)
    joined = _join_lookups(
        get_distinct_rentals(source).join(payments_by_rental, "rental_id"),
        lookups,
        as_of,
        rules,
    )
    aggregated = joined.withColumns(
        {"late_fee": total_fees, "count_rental": col("payments")}
    )
    return aggregated.select(
        [name for name in aggregated.columns if name in FACT_RENTAL.names]
    )


def _build_surrogate_key_lookups(
    copies: DataFrame,
    dim_film: DataFrame,
    dim_customer: DataFrame,
    dim_store: DataFrame,
    *extra_film_aggs: Column,
) -> Lookups:
    main_category_aggs = F.max("category").alias("category"), max_by(
        "film_key", "category"
    ).alias("film_key")
    films = dim_film.groupBy("film_id").agg(*main_category_aggs, *extra_film_aggs)
    copies = copies.join(dim_store.select("store_id", "store_key"), "store_id")
    return Lookups(
        join_summary(copies, films, ["film_id"]),
        _build_customer_lookup(dim_customer.where("is_current")),
    )


def _join_lookups(
    rentals: DataFrame, lookups: Lookups, as_of: date, rules: BusinessRules
) -> DataFrame:
    rental_measures = compute_rental_measures(rentals, lookups.copies, as_of, rules)
    return rental_measures.join(lookups.customers, "customer_id")


def _deduplicate_rentals(rentals: DataFrame, *join_keys: str) -> DataFrame:
    """Deduplicate on the join keys alone to save a shuffle. Resent rows are exact duplicates."""
    return rentals.groupBy(*join_keys).agg(
        *(F.max(name).alias(name) for name in _RENTAL_COLUMNS)
    )


def _build_customer_lookup(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", "customer_key", col("country").alias("customer_country")
    )
