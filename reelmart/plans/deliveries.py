"""Load the warehouse from incremental deliveries of new rentals, payments, films and stores.

Data can arrive out of order: a payment before its rental, or a rental before its film. Rows that
cannot be loaded yet go to a backlog that every run retries. Runs never read earlier deliveries or
stored facts: a bitmap tracks loaded rentals, and a running count tracks each customer's lifetime
rentals.

A run writes this state first and commits its facts last. The fact commit records the delivery
number, and state from an uncommitted delivery is ignored, so state and facts stay consistent after
a failure at any point.
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, max_by, when

from reelmart.concurrency import run_concurrently
from reelmart.functions.money import or_zero
from reelmart.operators.id_sets import (
    BITMAP_SCHEMA,
    Membership,
    build_bitmap,
    union_bitmaps,
)
from reelmart.operators.loading import LoadCounts, filter_new_rows
from reelmart.operators.membership import split_by_duplicate_keys
from reelmart.operators.ordering import number_rows
from reelmart.plans.load import report
from reelmart.settings import CALENDAR, RULES, DateRange, BusinessRules
from reelmart.sources.extracts import Source, land_extract
from reelmart.sources.layers import LayerStore
from reelmart.sources.schemas import COUNT, ID, INTEGER, SOURCE_SCHEMAS, TEXT, columns
from reelmart.sources.scratch import materialize, released_steps
from reelmart.warehouse import facts
from reelmart.warehouse.storage import Warehouse

_RENTAL_COUNTS_SCHEMA = columns(customer_id=ID, count=COUNT)
_RECEIPTS_SCHEMA = columns(delivery=INTEGER, event=TEXT, rental_id=ID, payment_id=ID)
# Audit events for a rental: first delivered, loaded, or a payment arrived after it was loaded.
_DELIVERED = "delivered"
_LOADED = "loaded"
_MISSED = "missed"


class DeliveryLoader:
    """Incremental loader for a warehouse whose facts all come from numbered deliveries."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark

    def load(
        self,
        delivery_number: int,
        delivery: Source,
        as_of: date,
        calendar: DateRange = CALENDAR,
        rules: BusinessRules = RULES,
    ) -> DataFrame:
        """Load a delivery and return the load counts per table.

        Tables other than rentals, payments, films and stores must be full extracts. Delivery
        numbers are non-negative and increasing; one at or below the last committed is a no-op.
        Redelivered rows are deduplicated and replace their backlog version. Stored facts are
        immutable, so a payment for an already loaded rental is only recorded as missed.
        """
        warehouse, layers = self._warehouse, self._state()
        load_counts = dict.fromkeys(warehouse.tables(), LoadCounts())
        if delivery_number <= warehouse.fact_rental.state().last_batch:
            return report(self._spark, load_counts)
        run_concurrently(
            self._spark, [table.create for table in warehouse.tables().values()]
        )
        first_key = warehouse.fact_rental.state().highest_key + 1
        metadata = {"delivery": delivery_number}
        should_compact = layers.is_deep()

        with released_steps(self._spark):
            with layers.add(metadata, should_compact) as layer_dir:
                pending, missed_payments = self._pending(delivery, layers)
                rental_counts = land_extract(
                    _customer_rental_counts(pending.rentals, layers),
                    layer_dir,
                    "tallies",
                )
                load_counts |= warehouse.load_dimensions(
                    pending, as_of, calendar, rules, rental_counts
                )
                lookups = facts.build_dimension_lookups(
                    delivery.inventory, *warehouse.keyed_dimensions()
                )
                facts_df = facts.build_rental_facts(pending, lookups, as_of, rules)
                keyed_df, fact_count = number_rows(
                    facts_df, facts.FACT_SORT_COLUMNS, "rental_key", first_key
                )
                metadata["highest_key"] = first_key + fact_count - 1

                loaded_bitmap = materialize(build_bitmap(keyed_df, "rental_id"))
                state_tables = self._left_over(
                    delivery_number, pending, missed_payments, loaded_bitmap
                )
                if should_compact:
                    loaded_bitmap = union_bitmaps(
                        loaded_bitmap.union(layers.read("loaded", BITMAP_SCHEMA))
                    )
                state_tables["loaded"] = loaded_bitmap.orderBy("id_range")
                writes = [
                    partial(land_extract, state_tables[name], layer_dir, name)
                    for name in state_tables
                ]
                run_concurrently(self._spark, writes)
            load_counts["fact_rental"] = LoadCounts(
                warehouse.fact_rental.append(keyed_df, delivery_number)
            )
        return report(self._spark, load_counts)

    def backlog(self, table: str) -> DataFrame:
        """Return the ``rentals``, ``payments`` or ``stores`` that could not be loaded yet."""
        return _read_backlog(self._state(), table)

    def progress(self) -> DataFrame:
        """Return each rental's delivery and load runs, fact totals and missed payment count."""
        event = col("event")
        stored_facts = self._warehouse.fact_rental.read()
        receipts = self._state().read_history("receipts", _RECEIPTS_SCHEMA)
        missed_payments = receipts.where(event == _MISSED).drop("delivery").distinct()
        dfs = [
            receipts.where(event != _MISSED),
            missed_payments.join(stored_facts, "payment_id", "left_anti"),
            stored_facts.select("rental_id", "amount", "late_fee"),
        ]
        return (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
            .groupBy("rental_id")
            .agg(
                F.min(when(event == _DELIVERED, col("delivery"))).alias(
                    "delivered_run"
                ),
                F.min(when(event == _LOADED, col("delivery"))).alias("loaded_run"),
                count_if(event.isNull()).alias("nb_facts"),
                or_zero(F.sum("amount")).alias("amount"),
                or_zero(F.sum("late_fee")).alias("late_fees"),
                count_if(event == _MISSED).alias("missed_payments"),
            )
        )

    def _state(self) -> LayerStore:
        layers = LayerStore(self._spark, f"{self._warehouse.path}/deliveries")
        fact_state = self._warehouse.fact_rental.state()
        if layers.notes.get("delivery", -1) > fact_state.last_batch:
            layers.pass_over_latest()
        if layers.notes.get("highest_key", 0) != fact_state.highest_key:
            raise ValueError(
                f"{self._warehouse.path} has facts that came from no delivery"
            )
        return layers

    def _pending(
        self, delivery: Source, layers: LayerStore
    ) -> tuple[Source, DataFrame]:
        """Merge the delivery with the backlog, excluding rentals that are already loaded.

        Returns the merged source and the delivered payments for the excluded rentals.
        """
        rental_ids = delivery.rentals.select("rental_id").union(
            delivery.payments.select("rental_id")
        )
        loaded_ids = Membership.asked_by(
            rental_ids, "rental_id", layers.read("loaded", BITMAP_SCHEMA)
        )
        payments = loaded_ids.mark(delivery.payments, "is_loaded")
        incoming = {
            "rentals": loaded_ids.mark(delivery.rentals, "is_loaded").where(
                "NOT is_loaded"
            ),
            "payments": payments.where("NOT is_loaded AND rental_id IS NOT NULL"),
            "stores": delivery.stores,
        }
        merges = [
            partial(_merge_backlog, df, _read_backlog(layers, name))
            for name, df in incoming.items()
        ]
        pending = dict(zip(incoming, run_concurrently(self._spark, merges)))
        # Materialize so Spark knows the size and can broadcast a small stores table in the
        # address and manager joins.
        pending["stores"] = materialize(pending["stores"])
        return delivery.replace(**pending), payments.where("is_loaded")

    def _left_over(
        self,
        delivery_number: int,
        pending: Source,
        missed_payments: DataFrame,
        loaded_bitmap: DataFrame,
    ) -> dict[str, DataFrame]:
        """Return the updated backlog tables and this run's audit events (``receipts``)."""
        loaded_ids = Membership(loaded_bitmap, "rental_id")
        rentals, payments = (
            loaded_ids.mark(pending.table(name), "done")
            for name in ("rentals", "payments")
        )
        null_payment_id = lit(None).cast(ID)
        events = [
            rentals.where("is_new").select(
                lit(_DELIVERED), "rental_id", null_payment_id
            ),
            rentals.where("done").select(lit(_LOADED), "rental_id", null_payment_id),
            missed_payments.select(lit(_MISSED), "rental_id", "payment_id"),
        ]
        receipts = reduce(DataFrame.union, events).select(lit(delivery_number), "*")
        return {
            "rentals": rentals.where("NOT done").drop("is_new", "done"),
            "payments": payments.where("NOT done").drop("is_new", "done"),
            "stores": filter_new_rows(
                pending.stores, self._warehouse.dim_store, "store_id"
            ).drop("is_new"),
            "receipts": receipts.toDF(*_RECEIPTS_SCHEMA.names),
        }


def _read_backlog(layers: LayerStore, table: str) -> DataFrame:
    return layers.read_latest(table, SOURCE_SCHEMAS[table])


def _merge_backlog(delivered: DataFrame, waiting: DataFrame) -> DataFrame:
    """Upsert delivered rows into the backlog, keeping one row per key.

    ``is_new`` flags keys that were not in the backlog. Rows with a unique key are neither shuffled
    nor materialized.
    """
    key, *value_columns = waiting.columns
    combined_df = delivered.select(
        key, lit(True).alias("is_new"), *value_columns
    ).unionByName(waiting.withColumn("is_new", lit(False)))
    latest_values = (max_by(name, "is_new").alias(name) for name in value_columns)
    duplicates_df, unique_df = split_by_duplicate_keys(combined_df, key)
    deduped_df = duplicates_df.groupBy(key).agg(
        *latest_values, bool_and("is_new").alias("is_new")
    )
    return materialize(deduped_df).unionByName(unique_df)


def _customer_rental_counts(rentals: DataFrame, layers: LayerStore) -> DataFrame:
    increments = rentals.where("is_new").select("customer_id", lit(1))
    counts = layers.read_latest("tallies", _RENTAL_COUNTS_SCHEMA).union(increments)
    return counts.groupBy("customer_id").agg(F.sum("count").alias("count"))
