"""Point-in-time customer snapshots and SCD2 backfill of the customer dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    col,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    struct,
    when,
)

from reelmart.functions.dates import month_index
from reelmart.functions.rentals import LOYAL, OCCASIONAL, REGULAR
from reelmart.operators.loading import LoadCounts, append_with_surrogate_keys
from reelmart.settings import RULES, BusinessRules
from reelmart.sources.entities import distinct_rentals, join_address
from reelmart.sources.extracts import Source
from reelmart.sources.tables import Table
from reelmart.warehouse.dimensions import CUSTOMER_DETAILS, TRACKED_CUSTOMER_COLUMNS

_ACCOUNT_COLUMNS = (
    "store_id",
    *CUSTOMER_DETAILS,
    "address_id",
    "active",
    "create_date",
)


def get_customers_as_of(source: Source, as_of: date) -> DataFrame:
    """Return customer accounts at the start of ``as_of``, including those deleted since."""
    later_changes = source.customer_history.where(col("replaced_at") >= as_of)
    changed = later_changes.groupBy("customer_id").agg(_earliest_replaced_account())
    unchanged = source.customers.join(changed, "customer_id", "left_anti")
    accounts = changed.select("customer_id", "account.*").unionByName(
        unchanged.select("customer_id", *_ACCOUNT_COLUMNS)
    )
    return accounts.where(col("create_date") < as_of)


def backfill_customers(
    source: Source,
    table: Table,
    first_load: date,
    last_load: date,
    rules: BusinessRules = RULES,
) -> LoadCounts:
    """Backfill an empty customer dimension with the versions monthly loads would have produced."""
    if table.state().parts:
        raise ValueError(
            f"{table.path} already holds customers, and facts may point to them"
        )
    versions = build_monthly_versions(source, first_load, last_load, rules)
    return append_with_surrogate_keys(table, versions, ["date_from", "customer_id"])


def build_monthly_versions(
    source: Source, first_load: date, last_load: date, rules: BusinessRules = RULES
) -> DataFrame:
    """Build the SCD2 versions for loads on the first of each month, starting at ``first_load``.

    The loads are not replayed. A version can start only at the first load that sees one of the
    customer's rows, or at the load after their rentals reach a new segment, so only those few loads
    per customer are evaluated, regardless of the number of months. Loads are indexed from 0.
    """
    if first_load.day != 1 or last_load.day != 1:
        raise ValueError("monthly loads run on the first day of a month")
    last_index = _load_index_as_of(lit(last_load), first_load)
    validity_ranges = _build_account_validity_ranges(
        source, first_load, last_index
    ).join(_find_segment_start_loads(source, first_load, rules), "customer_id", "left")
    load_index = col("load")
    candidate_loads = array_distinct(array("from_load", "regular_load", "loyal_load"))
    snapshots = (
        validity_ranges.withColumn("load", explode(candidate_loads))
        .where(load_index.between(col("from_load"), col("to_load")))
        .withColumn(
            "segment",
            when(load_index >= col("loyal_load"), LOYAL)
            .when(load_index >= col("regular_load"), REGULAR)
            .otherwise(OCCASIONAL),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("load")
    tracked = struct(*TRACKED_CUSTOMER_COLUMNS)
    versions = (
        snapshots.withColumn(
            "opens", ~tracked.eqNullSafe(lag(tracked).over(customer_window))
        )
        .where("opens")
        .withColumn("date_from", add_months(lit(first_load), load_index))
        .withColumn("date_to", date_sub(lead("date_from").over(customer_window), 1))
    )
    return versions.select(
        "customer_id",
        *CUSTOMER_DETAILS,
        *TRACKED_CUSTOMER_COLUMNS,
        col("date_to").isNull().alias("is_current"),
        "date_from",
        "date_to",
    )


def _earliest_replaced_account() -> Column:
    sort_key = struct("replaced_at", "history_id")
    return min_by(struct(*_ACCOUNT_COLUMNS), sort_key).alias("account")


def _load_index_as_of(timestamp: Column | str, first_load: date) -> Column:
    return month_index(timestamp) - month_index(lit(first_load))


def _build_account_validity_ranges(
    source: Source, first_load: date, last_index: Column
) -> DataFrame:
    """Return each customer row visible to a load, with the first and last load it is valid for.

    Changes are deduplicated by month first, so each window partition has at most one row per month.
    """
    historical = (
        source.customer_history.where(col("replaced_at") >= first_load)
        .withColumn(
            "to_load", least(_load_index_as_of("replaced_at", first_load), last_index)
        )
        .groupBy("customer_id", "to_load")
        .agg(_earliest_replaced_account())
        .select("customer_id", "to_load", "account.*")
    )
    current = source.customers.select(
        "customer_id", (last_index + 1).alias("to_load"), *_ACCOUNT_COLUMNS
    )
    previous_to_load = lag("to_load", default=-1).over(
        Window.partitionBy("customer_id").orderBy("to_load")
    )
    validity_ranges = historical.unionByName(current).withColumn(
        "from_load",
        greatest(previous_to_load, _load_index_as_of("create_date", first_load)) + 1,
    )
    return join_address(
        validity_ranges.withColumn("to_load", least("to_load", last_index)), source
    )


def _find_segment_start_loads(
    source: Source, first_load: date, rules: BusinessRules
) -> DataFrame:
    """Find the first loads at which each customer qualifies as regular and as loyal."""
    next_load_index = (_load_index_as_of("rental_date", first_load) + 1).alias("load")
    running_total = F.sum("count").over(
        Window.partitionBy("customer_id").orderBy("load")
    )
    return (
        distinct_rentals(source, "customer_id", next_load_index)
        .groupBy("customer_id", "load")
        .count()
        .withColumn("rentals", running_total)
        .groupBy("customer_id")
        .agg(
            _first_load_reaching_count(rules.regular_from).alias("regular_load"),
            _first_load_reaching_count(rules.loyal_from).alias("loyal_load"),
        )
    )


def _first_load_reaching_count(min_rentals: int) -> Column:
    return F.min(when(col("rentals") >= min_rentals, col("load")))
