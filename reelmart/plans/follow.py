"""Apply change feeds, including updates and deletes, to the fact table.

A regular load is append-only, and a refresh compares all facts with the full source. This module
only processes rentals that may have changed: those referenced in a feed, those whose inventory
item was updated, those not yet returned, and those with no fact yet. The rest are never shuffled.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from reelmart.concurrency import run_concurrently
from reelmart.operators.hash_tree import row_hashes
from reelmart.operators.id_sets import (
    Membership,
    build_bitmap,
    intersect_and_subtract,
    build_singleton_bitmaps,
    union_bitmaps,
)
from reelmart.operators.loading import append_with_surrogate_keys
from reelmart.operators.membership import filter_by_batch_keys
from reelmart.settings import CALENDAR, RULES, DateRange, BusinessRules
from reelmart.sources.extracts import Source
from reelmart.sources.literals import literal_rows
from reelmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    released_steps,
)
from reelmart.warehouse import facts
from reelmart.warehouse.schemas import FACT_RENTAL
from reelmart.warehouse.storage import Warehouse

_CHANGE_KINDS = ("inserted", "updated", "deleted")
_VALUE_COLUMNS = [name for name in FACT_RENTAL.names if name != "rental_key"]
# Columns taken from the customer version that was current when the fact was loaded.
_CUSTOMER_VERSION_COLUMNS = ("customer_key", "customer_country")


def apply_change_feeds(
    source: Source,
    feeds: Mapping[str, DataFrame],
    warehouse: Warehouse,
    as_of: date,
    calendar: DateRange = CALENDAR,
    rules: BusinessRules = RULES,
) -> DataFrame:
    """Load the dimensions, apply fact changes in one commit, and return counts per change kind.

    ``feeds`` are the changes from the last loaded extract to ``source``, as written by ``capture``.
    A fact is deleted if its payment or rental was deleted, or the two no longer match. An updated
    fact keeps its surrogate key, and keeps its customer version unless the rental was reassigned to
    another customer. Adopted facts are left unchanged, as are facts whose dimension lookups no
    longer match (for example after an erasure). Applying the same feeds again is a no-op.
    """
    spark = warehouse.spark
    table = warehouse.fact_rental
    kind = col("change_kind")
    run_concurrently(spark, [target.create for target in warehouse.tables().values()])
    warehouse.load_dimensions(source, as_of, calendar, rules)
    with released_steps(spark):
        affected_ids = Membership(
            _affected_rental_ids(source, feeds, warehouse), "rental_id"
        )
        paid_rentals = materialize(
            warehouse.without_adopted(facts.paid_rentals(source, affected_ids.members))
        )
        stored_facts = affected_ids.members(table.read()).where(isnotnull("payment_id"))
        flagged_df = Membership(
            build_bitmap(stored_facts, "payment_id"), "payment_id"
        ).mark(paid_rentals, "known")
        existing_df = flagged_df.where("known")
        new_df = flagged_df.where("NOT known")
        lookups = warehouse.lookups(source)
        candidate_facts = facts.build_loadable_rentals(
            existing_df, lookups, as_of, rules
        )
        inserts = facts.build_loadable_rentals(new_df, lookups, as_of, rules)
        changes, *change_counts = materialize_with_metrics(
            _compute_fact_changes(stored_facts, existing_df, candidate_facts),
            *(count_if(kind == name) for name in _CHANGE_KINDS[1:])
        )
        updates, deletes = (changes.where(kind == name) for name in _CHANGE_KINDS[1:])
        with table.log.held():
            if any(change_counts):
                table.merge(updates, table.key, deletes)
            counts = (
                append_with_surrogate_keys(
                    table, inserts, facts.FACT_SORT_COLUMNS
                ).inserted,
                *change_counts,
            )
    return literal_rows(
        spark, zip(_CHANGE_KINDS, counts), "struct<change_kind:string,facts:bigint>"
    )


def diff_facts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two fact snapshots by key, returning each fact's latest values and ``change_kind``.

    Facts present in both snapshots are compared by 128-bit hash to avoid shuffling their values.
    """
    key = "rental_key"
    before_df, after_df = (
        df.select(key, *_VALUE_COLUMNS) for df in (before_df, after_df)
    )
    existing_keys = Membership(build_bitmap(before_df, key), key)
    deleted_keys = Membership(
        intersect_and_subtract(
            [build_singleton_bitmaps(before_df, key)],
            build_singleton_bitmaps(after_df, key),
        ),
        key,
    )
    old_hashes, new_hashes = (
        df.select(key, struct(*row_hashes(df)).alias(name))
        for df, name in ((before_df, "old"), (existing_keys.members(after_df), "new"))
    )
    updated_keys = Membership(
        build_bitmap(old_hashes.join(new_hashes, key).where("old != new"), key), key
    )
    kind = when(col("revised"), "updated").when(col("known"), "unchanged")
    flagged_df = updated_keys.mark(existing_keys.mark(after_df, "known"), "revised")
    current_df = flagged_df.select(
        *after_df.columns, kind.otherwise("inserted").alias("change_kind")
    )
    return current_df.union(
        deleted_keys.members(before_df).withColumn("change_kind", lit("deleted"))
    )


def _affected_rental_ids(
    source: Source, feeds: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    stored_facts = warehouse.fact_rental.read()
    old_and_new_ids = explode(array("old.rental_id", "new.rental_id")).alias(
        "rental_id"
    )
    affected_dfs = [
        feeds[table].select(old_and_new_ids) for table in ("rentals", "payments")
    ]
    if "inventory" in feeds:
        updated_inventory = (
            feeds["inventory"]
            .where("change_kind = 'update'")
            .select("new.inventory_id")
        )
        affected_dfs.append(
            filter_by_batch_keys(stored_facts, updated_inventory, "inventory_id")
        )
    bitmaps = [
        build_singleton_bitmaps(df, "rental_id")
        for df in (*affected_dfs, stored_facts.where("NOT is_returned"))
    ]
    return union_bitmaps(
        reduce(DataFrame.union, bitmaps, warehouse.loaded_rentals().pending(source))
    )


def _compute_fact_changes(
    stored_facts: DataFrame, paid_rentals: DataFrame, candidate_facts: DataFrame
) -> DataFrame:
    """Return the changed facts, with new values for updates and old values for deletes."""
    old_row = col("old")
    candidate_row = col("offer")
    same_customer = old_row["customer_id"] == candidate_row["customer_id"]
    updated_row = reduce(
        lambda row, name: row.withField(name, old_row[name]),
        _CUSTOMER_VERSION_COLUMNS,
        candidate_row,
    )
    old_row_if_paid = when(old_row["rental_id"] == col("paid_for"), old_row)
    new_row = coalesce(when(same_customer, updated_row), candidate_row, old_row_if_paid)
    kind = when(isnull("new"), "deleted").otherwise("updated").alias("change_kind")
    return (
        stored_facts.select(
            "payment_id", "rental_key", struct(*_VALUE_COLUMNS).alias("old")
        )
        .join(
            paid_rentals.select("payment_id", col("rental_id").alias("paid_for")),
            "payment_id",
            "left",
        )
        .join(
            _pack_values(candidate_facts, "payment_id", "offer"), "payment_id", "left"
        )
        .withColumn("new", new_row)
        .where(~old_row.eqNullSafe(col("new")))
        .select("rental_key", inline(array(coalesce("new", old_row))), kind)
    )


def _pack_values(df: DataFrame, key: str, struct_name: str) -> DataFrame:
    return df.select(key, struct(*_VALUE_COLUMNS).alias(struct_name))
