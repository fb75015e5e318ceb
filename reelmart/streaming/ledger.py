"""Maintain one row per rental from checkout, return and payment events arriving in any order."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, zeroifnull
from pyspark.sql.types import DecimalType

from reelmart.functions.money import MEASURE_TYPE, or_zero
from reelmart.functions.rentals import days_kept, late_fee
from reelmart.settings import AS_OF
from reelmart.sources.entities import copies_with_film
from reelmart.sources.extracts import Source
from reelmart.sources.schemas import COUNT, ID, INTEGER, TIMESTAMP, columns
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Table
from reelmart.streaming.jobs import StreamJob, deduplicate_stream
from reelmart.streaming.running import IncrementalAggregate

# Each attribute is populated by a single event and is null until that event arrives.
_RENTAL_ATTRIBUTES = {
    "customer_id": ID,
    "film_id": ID,
    "store_id": ID,
    "allowed_days": INTEGER,
    "rental_date": TIMESTAMP,
    "return_date": TIMESTAMP,
}
LEDGER_SCHEMA = columns(
    rental_id=ID, **_RENTAL_ATTRIBUTES, nb_payments=COUNT, amount=DecimalType(18, 2)
)


def rental_ledger(
    rental_events_df: DataFrame,
    payments_df: DataFrame,
    source: Source,
    output_dir: str,
    as_of: date = AS_OF,
) -> StreamJob:
    """Build a job that merges rental events and payments into the ledger.

    A return or payment that arrives before its checkout creates a partial row, which is hidden
    until the checkout arrives. Inventory and films are read once, when the job is created.
    """
    ledger = _open_ledger_table(source.spark, output_dir)
    inventory_df = materialize(
        copies_with_film(source).select(
            "inventory_id", "film_id", "store_id", "allowed_days"
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checkouts_df = batch_df.join(inventory_df, "inventory_id")
        other_events_df = batch_df.where(isnull("inventory_id"))
        ledger.add(
            checkouts_df.unionByName(other_events_df, allowMissingColumns=True),
            batch_id,
        )

    rental_payments_df = payments_df.where(isnotnull("rental_id")).withColumn(
        "nb_payments", lit(1)
    )
    unique_payments_df = deduplicate_stream(
        rental_payments_df, "payment_id", "rental_id", "amount", "nb_payments"
    )
    events_df = rental_events_df.unionByName(
        unique_payments_df, allowMissingColumns=True
    )
    return StreamJob(
        events_df, process_batch, partial(read_rental_ledger, as_of=as_of), output_dir
    )


def read_rental_ledger(
    spark: SparkSession, output_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Read rentals with a recorded checkout. Open rentals accrue late fees up to ``as_of``."""
    duration_days = days_kept(as_of)
    ledger_df = _open_ledger_table(spark, output_dir).read()
    return ledger_df.where(isnotnull("film_id")).select(
        "rental_id",
        "customer_id",
        "film_id",
        "store_id",
        "nb_payments",
        "amount",
        isnotnull("return_date").alias("is_returned"),
        duration_days.cast(MEASURE_TYPE).alias("rental_duration"),
        late_fee(duration_days, col("allowed_days")).alias("late_fee"),
    )


def _open_ledger_table(spark: SparkSession, output_dir: str) -> IncrementalAggregate:
    return IncrementalAggregate(
        Table(spark, output_dir, LEDGER_SCHEMA, order_by=["rental_id"]), _merge_entries
    )


def _merge_entries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("rental_id").agg(
        *(F.max(name).alias(name) for name in _RENTAL_ATTRIBUTES),
        zeroifnull(F.sum("nb_payments")).alias("nb_payments"),
        or_zero(F.sum("amount")).alias("amount"),
    )
