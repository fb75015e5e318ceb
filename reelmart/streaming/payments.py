"""Streaming jobs that process payments.

The other tables are read once, when a job is created. Payments with no matching loadable rental
are counted in the log and quarantined for later investigation or reprocessing.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, year
from pyspark.sql.types import DecimalType

from reelmart.functions.dates import key_date
from reelmart.functions.money import total
from reelmart.operators.id_sets import Membership, build_bitmap
from reelmart.operators.loading import append_with_surrogate_keys
from reelmart.settings import AS_OF, CALENDAR, RULES, BusinessRules
from reelmart.sources.extracts import Source
from reelmart.sources.pruning import build_id_range_filter
from reelmart.sources.schemas import COUNT, ID, INTEGER, TEXT, columns
from reelmart.sources.scratch import materialize, released_steps
from reelmart.sources.tables import Table
from reelmart.streaming.jobs import StreamJob, deduplicate_stream
from reelmart.streaming.running import IncrementalAggregate
from reelmart.warehouse import facts
from reelmart.warehouse.storage import Warehouse

log = logging.getLogger(__name__)

SKIPPED_PAYMENTS_SCHEMA = columns(payment_id=ID, rental_id=ID, amount=DecimalType(5, 2))
MONTHLY_REVENUE_SCHEMA = columns(
    year=INTEGER,
    month=INTEGER,
    category=TEXT,
    total_revenue=DecimalType(18, 2),
    nb_rentals=COUNT,
)


def fact_load(
    payments_df: DataFrame,
    source: Source,
    warehouse: Warehouse,
    as_of: date = AS_OF,
    rules: BusinessRules = RULES,
) -> StreamJob:
    """Refresh the dimensions and build a job that appends one fact row per payment.

    Payments are deduplicated against the fact table, so the stream is stateless and can continue
    from a batch load. Pass the same ``rules`` as that load to keep fees and segments consistent
    across existing and new rows.
    """
    fact_table = warehouse.fact_rental
    warehouse.load_dimensions(source, as_of, CALENDAR, rules)
    lookups = warehouse.lookups(source)
    rentals_df = warehouse.without_adopted(facts.get_distinct_rentals(source))
    rentals_df = _materialize_sorted_by_id(
        facts.match_rentals_to_lookups(rentals_df, lookups)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with released_steps(source.spark):
            loaded_bitmap_df = build_bitmap(
                fact_table.read().where(build_id_range_filter(batch_df, "payment_id")),
                "payment_id",
            )
            flagged_df = Membership(loaded_bitmap_df, "payment_id").mark(
                batch_df, "is_loaded"
            )
            new_payments_df = materialize(
                flagged_df.where("NOT is_loaded").drop("is_loaded").distinct()
            )
            paid_rentals_df = Membership(
                build_bitmap(new_payments_df, "rental_id"), "rental_id"
            ).members(rentals_df)
            _quarantine_unmatched_payments(
                new_payments_df, paid_rentals_df, warehouse.path, batch_id
            )
            facts_df = facts.compute_fact_measures(
                new_payments_df.join(paid_rentals_df, "rental_id"), as_of, rules
            )
            append_with_surrogate_keys(fact_table, facts_df, facts.FACT_SORT_COLUMNS)
        fact_table.compact()

    projected_df = payments_df.select("payment_id", "rental_id", "amount")
    return StreamJob(projected_df, process_batch, read_facts, warehouse.path)


def read_facts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read the warehouse's rental fact table."""
    return Warehouse(spark, warehouse_dir).fact_rental.read()


def monthly_revenue(
    payments_df: DataFrame, source: Source, output_dir: str
) -> StreamJob:
    """Build a job that aggregates revenue by rental month and category.

    A late payment updates the month of its rental.
    """
    rental_date = key_date(col("date_key"))
    rentals_df = facts.build_loadable_rentals(
        facts.get_distinct_rentals(source), facts.build_source_lookups(source), AS_OF
    )
    rentals_df = _materialize_sorted_by_id(
        rentals_df.select(
            "rental_id",
            year(rental_date).alias("year"),
            month(rental_date).alias("month"),
            "category",
        )
    )
    totals = _open_revenue_table(source.spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = rentals_df.where(build_id_range_filter(batch_df, "rental_id"))
        _quarantine_unmatched_payments(batch_df, candidates_df, output_dir, batch_id)
        matched_df = batch_df.join(candidates_df, "rental_id")
        measures = {"total_revenue": col("amount"), "nb_rentals": lit(1)}
        totals.add(
            matched_df.withColumns(measures).select(MONTHLY_REVENUE_SCHEMA.names),
            batch_id,
        )

    unique_payments_df = deduplicate_stream(
        payments_df, "payment_id", "rental_id", "amount"
    )
    return StreamJob(
        unique_payments_df, process_batch, read_monthly_revenue, output_dir
    )


def read_monthly_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the revenue totals and rental counts written by ``monthly_revenue``."""
    return _open_revenue_table(spark, output_dir).read()


def read_skipped_payments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the payments quarantined by the job that writes to ``output_dir``."""
    return _open_skipped_table(spark, output_dir).read().distinct()


def _open_skipped_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/skipped_payments", SKIPPED_PAYMENTS_SCHEMA)


def _quarantine_unmatched_payments(
    payments_df: DataFrame, rentals_df: DataFrame, output_dir: str, batch_id: int
) -> None:
    quarantine_table = _open_skipped_table(rentals_df.sparkSession, output_dir)
    if batch_id > quarantine_table.state().last_batch:
        unmatched_count = quarantine_table.append(
            payments_df.join(rentals_df, "rental_id", "left_anti"), batch_id
        )
        log.info(
            "batch %d: %d payments have no loadable rental", batch_id, unmatched_count
        )
        quarantine_table.compact()


def _open_revenue_table(spark: SparkSession, output_dir: str) -> IncrementalAggregate:
    table = Table(
        spark,
        output_dir,
        MONTHLY_REVENUE_SCHEMA,
        order_by=["year", "month", "category"],
    )
    return IncrementalAggregate(table, _sum_revenue)


def _materialize_sorted_by_id(rentals_df: DataFrame) -> DataFrame:
    return materialize(
        rentals_df.repartitionByRange("rental_id").sortWithinPartitions("rental_id")
    )


def _sum_revenue(rows: DataFrame) -> DataFrame:
    return rows.groupBy("year", "month", "category").agg(
        total("total_revenue").alias("total_revenue"),
        F.sum("nb_rentals").alias("nb_rentals"),
    )
