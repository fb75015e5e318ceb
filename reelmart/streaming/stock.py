"""Maintain daily stock movements per store from the rental stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmart.functions.dates import date_key, key_date
from reelmart.sources.schemas import COUNT, ID, INTEGER, columns
from reelmart.sources.tables import Table
from reelmart.streaming.jobs import StreamJob, deduplicate_stream
from reelmart.streaming.running import IncrementalAggregate

STORE_MOVEMENTS_SCHEMA = columns(
    date_key=INTEGER, store_id=ID, checkouts=COUNT, checkins=COUNT
)


def store_stock(
    rentals_df: DataFrame, inventory_df: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that counts daily checkouts and check-ins per store.

    Rentals with an unknown inventory ID are ignored.
    """
    movements = _open_movements_table(rentals_df.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        movements.add(
            _compute_movements(batch_df.join(inventory_df, "inventory_id")), batch_id
        )

    unique_rentals_df = deduplicate_stream(
        rentals_df, "rental_id", "inventory_id", "rental_date", "return_date"
    )
    return StreamJob(unique_rentals_df, process_batch, read_store_stock, output_dir)


def read_store_stock(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the movements written by ``store_stock``, with a running total of outstanding rentals.

    The total is computed at read time, so a late-arriving record updates only two daily rows
    rather than every subsequent day.
    """
    cumulative_window = Window.partitionBy("store_id").orderBy("date_key")
    outstanding = F.sum(col("checkouts") - col("checkins")).over(cumulative_window)
    full_date = key_date(col("date_key")).alias("full_date")
    movements_df = _open_movements_table(spark, output_dir).read()
    return movements_df.select(
        "store_id", full_date, "checkouts", "checkins", outstanding.alias("outstanding")
    )


def _open_movements_table(spark: SparkSession, output_dir: str) -> IncrementalAggregate:
    table = Table(
        spark, output_dir, STORE_MOVEMENTS_SCHEMA, order_by=["date_key", "store_id"]
    )
    return IncrementalAggregate(table, _sum_movements)


def _compute_movements(rentals_df: DataFrame) -> DataFrame:
    events_df = rentals_df.unpivot(
        "store_id", ["rental_date", "return_date"], "event", "moment"
    )
    return events_df.where(col("moment").isNotNull()).select(
        "store_id",
        date_key("moment").alias("date_key"),
        (col("event") == "rental_date").cast("bigint").alias("checkouts"),
        (col("event") == "return_date").cast("bigint").alias("checkins"),
    )


def _sum_movements(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date_key", "store_id").agg(
        F.sum("checkouts").alias("checkouts"), F.sum("checkins").alias("checkins")
    )
