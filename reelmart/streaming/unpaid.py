"""Flag rentals that are not paid within 24 hours, using the rental and payment streams.

A rental and its payment can arrive in either order and arbitrarily far apart. A stream-stream outer
join would require a watermark and drop late records, so both streams are persisted to a ledger
sorted by rental ID, and each micro-batch re-evaluates only the rentals it references.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    exists,
    flatten,
    lit,
    to_date,
)

from reelmart.operators.joins import force_reshuffle, join_summary
from reelmart.sources.pruning import build_id_range_filter
from reelmart.sources.schemas import BOOLEAN, ID, TIMESTAMP, columns
from reelmart.sources.tables import Table
from reelmart.streaming.jobs import StreamJob
from reelmart.streaming.running import IncrementalAggregate

PAYMENT_WINDOW = timedelta(hours=24)

_RENTAL_FIELDS = {
    "rental_id": ID,
    "customer_id": ID,
    "inventory_id": ID,
    "rental_date": TIMESTAMP,
}
LEDGER_SCHEMA = columns(**_RENTAL_FIELDS, payment_date=TIMESTAMP)
SETTLEMENT_STATUS_SCHEMA = columns(**_RENTAL_FIELDS, settled=BOOLEAN)


def unpaid_rentals(
    rentals_df: DataFrame, payments_df: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that flags unpaid rentals.

    A late-arriving payment clears the flag if it is dated within the payment window.
    """
    spark = rentals_df.sparkSession
    ledger = Table(
        spark,
        f"{output_dir}/ledger",
        LEDGER_SCHEMA,
        order_by=["rental_id", "payment_date"],
    )
    settlements = _open_settlement_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > ledger.state().last_batch:
            ledger.append(
                batch_df.distinct().repartitionByRange(*ledger.order_by), batch_id
            )
            ledger.compact()
        candidates_df = ledger.read().where(
            build_id_range_filter(batch_df, "rental_id")
        )
        rental_ids_df = batch_df.select("rental_id").distinct()
        matched_df = join_summary(
            candidates_df, rental_ids_df, ["rental_id"], "left_semi"
        )
        settlements.add(
            _compute_settlement_status(force_reshuffle(matched_df, ["rental_id"])),
            batch_id,
        )

    events_df = rentals_df.select(*_RENTAL_FIELDS).unionByName(
        payments_df.select("rental_id", "payment_date").dropna(),
        allowMissingColumns=True,
    )
    return StreamJob(events_df, process_batch, read_unpaid_rentals, output_dir)


def read_unpaid_rentals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rentals currently flagged by ``unpaid_rentals``."""
    return (
        _open_settlement_table(spark, output_dir)
        .read()
        .where(~col("settled"))
        .drop("settled")
    )


def _open_settlement_table(
    spark: SparkSession, output_dir: str
) -> IncrementalAggregate:
    table = Table(
        spark,
        f"{output_dir}/verdicts",
        SETTLEMENT_STATUS_SCHEMA,
        order_by=["rental_id"],
    )
    return IncrementalAggregate(table, _merge_settlement_status)


def _compute_settlement_status(events_df: DataFrame) -> DataFrame:
    """Determine whether each rental in ``events_df`` has a payment within the payment window.

    The window includes the start or end of every day it overlaps, so checking each day's first and
    last payment is sufficient. This limits the collected timestamps to two per rental per day.
    """
    daily_bounds = array(F.min("payment_date"), F.max("payment_date")).alias("moments")
    rental_attributes = (
        F.max(name).alias(name) for name in _RENTAL_FIELDS if name != "rental_id"
    )
    rented_at = col("rental_date")
    is_paid_on_time = exists(
        "moments",
        lambda paid_at: paid_at.between(rented_at, rented_at + PAYMENT_WINDOW),
    )
    return (
        events_df.groupBy(*_RENTAL_FIELDS, to_date("payment_date"))
        .agg(daily_bounds)
        .groupBy("rental_id")
        .agg(*rental_attributes, flatten(collect_list("moments")).alias("moments"))
        .where(rented_at.isNotNull())
        .select(*_RENTAL_FIELDS, coalesce(is_paid_on_time, lit(False)).alias("settled"))
    )


def _merge_settlement_status(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_RENTAL_FIELDS).agg(bool_or("settled").alias("settled"))
