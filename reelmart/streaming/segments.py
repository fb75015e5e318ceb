"""Maintain customer loyalty segments from the rental stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    get,
    least,
    lit,
    size,
    sort_array,
)
from pyspark.sql.types import ArrayType

from reelmart.functions.rentals import segment
from reelmart.settings import RULES, BusinessRules
from reelmart.sources.schemas import COUNT, ID, TIMESTAMP, columns
from reelmart.sources.tables import Table
from reelmart.streaming.jobs import StreamJob, deduplicate_stream
from reelmart.streaming.running import IncrementalAggregate

CUSTOMER_ACTIVITY_SCHEMA = columns(
    customer_id=ID, rental_count=COUNT, earliest=ArrayType(TIMESTAMP)
)


def customer_segments(
    rentals_df: DataFrame, output_dir: str, rules: BusinessRules = RULES
) -> StreamJob:
    """Build a job that tracks each customer's segment and when they reached each tier.

    A late-arriving rental can move those timestamps earlier, so each customer's first
    ``rules.loyal_from`` rental dates are stored along with a count. This keeps state bounded even
    for the walk-in account. Raising the top-tier threshold is an error if it requires dates that
    this output has already discarded.
    """
    activity = _open_activity_table(rentals_df.sparkSession, output_dir, rules)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        activity.add(_compute_activity(batch_df, rules), batch_id)

    unique_rentals_df = deduplicate_stream(
        rentals_df, "rental_id", "customer_id", "rental_date"
    )
    return StreamJob(
        unique_rentals_df,
        process_batch,
        partial(read_customer_segments, rules=rules),
        output_dir,
    )


def read_customer_segments(
    spark: SparkSession, output_dir: str, rules: BusinessRules = RULES
) -> DataFrame:
    """Read the current segments from the output of ``customer_segments``."""
    activity_df = _open_activity_table(spark, output_dir, rules).read()
    return activity_df.select(
        "customer_id",
        "rental_count",
        segment(col("rental_count"), rules).alias("segment"),
        get("earliest", rules.regular_from - 1).alias("regular_since"),
        get("earliest", rules.loyal_from - 1).alias("loyal_since"),
    )


def _open_activity_table(
    spark: SparkSession, output_dir: str, rules: BusinessRules
) -> IncrementalAggregate:
    table = Table(spark, output_dir, CUSTOMER_ACTIVITY_SCHEMA, order_by=["customer_id"])
    required_date_count = least("rental_count", lit(rules.loyal_from))
    if not table.read().where(size("earliest") < required_date_count).isEmpty():
        raise ValueError(
            f"{output_dir} was kept for a lower top tier; start a new output"
        )
    return IncrementalAggregate(table, partial(_merge_activity, rules=rules))


def _compute_activity(rentals_df: DataFrame, rules: BusinessRules) -> DataFrame:
    """Return a rental count row per customer, plus a row for each of their earliest rentals."""
    counts_df = rentals_df.groupBy("customer_id").agg(count("*").alias("rental_count"))
    # Spark applies the row_number limit before the shuffle, which avoids skew from large customers.
    row_number = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("rental_date")
    )
    earliest_df = (
        rentals_df.withColumn("place", row_number)
        .where(col("place") <= rules.loyal_from)
        .select("customer_id", array("rental_date").alias("earliest"))
    )
    return counts_df.unionByName(earliest_df, allowMissingColumns=True)


def _merge_activity(rows: DataFrame, rules: BusinessRules) -> DataFrame:
    earliest_dates = F.slice(
        sort_array(flatten(collect_list("earliest"))), 1, rules.loyal_from
    )
    return rows.groupBy("customer_id").agg(
        F.sum("rental_count").alias("rental_count"), earliest_dates.alias("earliest")
    )
