"""Rentals and payments stored as co-bucketed tables, so that repeated joins are cheap.

Both tables are bucketed by ``rental_id`` and a salt column, ``lane``. Nearly every rental uses only
lane 0. A hot rental's payments are split across additional lanes and its rental row is replicated
to each, which prevents bucket skew. Each rental includes its film's rental terms, and each payment
the sum of the preceding payments, so every lane can be aggregated independently.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from reelmart.functions.dates import days_between
from reelmart.functions.money import MEASURE_TYPE, TOTAL_TYPE, or_zero
from reelmart.functions.rentals import late_fee
from reelmart.operators.joins import HotKeys
from reelmart.operators.ordering import preceding_rows_window, with_preceding_sums
from reelmart.settings import RULES, BusinessRules
from reelmart.sources.buckets import BucketSpec
from reelmart.sources.entities import copies_with_film
from reelmart.sources.extracts import Source, extract_path
from reelmart.sources.layers import LayerStore
from reelmart.sources.schemas import ID, INTEGER, TIMESTAMP, columns
from reelmart.warehouse import facts

_JOIN_KEY = ("rental_id", "lane")
_SCHEMAS = {
    "rentals": columns(
        rental_id=ID,
        lane=INTEGER,
        inventory_id=ID,
        customer_id=ID,
        rental_date=TIMESTAMP,
        return_date=TIMESTAMP,
        film_id=ID,
        store_id=ID,
        allowed_days=INTEGER,
        rental_rate=DecimalType(4, 2),
    ),
    "payments": columns(
        rental_id=ID,
        lane=INTEGER,
        payment_id=ID,
        payment_date=TIMESTAMP,
        amount=DecimalType(12, 2),
        paid_before=DecimalType(18, 2),
    ),
}


class BucketedTables:
    """The bucketed rentals and payments tables stored under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._layers = LayerStore(spark, path)

    def store(
        self, source: Source, buckets: int | None = None, lane_size: int = 1_000_000
    ) -> None:
        """Overwrite both tables in one commit. ``buckets`` defaults to the shuffle partition count.

        Rows are deduplicated, and payments without a rental id are dropped. A rental id that
        appears only in payments gets a placeholder rental row of nulls.
        """
        num_buckets = buckets or int(
            self._spark.conf.get("spark.sql.shuffle.partitions")
        )
        bucket_spec = BucketSpec(num_buckets, _JOIN_KEY)
        hot_ids = HotKeys.of(source.payments, "rental_id").ids
        with self._layers.add(
            {"buckets": num_buckets, "split": hot_ids}, folded=True
        ) as layer_dir:
            paths = {name: extract_path(layer_dir, name) for name in _SCHEMAS}
            bucket_spec.write(
                _bucket_payments(source, bucket_spec, hot_ids, lane_size),
                paths["payments"],
            )
            payments = bucket_spec.read(
                self._spark, paths["payments"], _SCHEMAS["payments"]
            )
            bucket_spec.write(
                _replicate_rentals(source, bucket_spec, payments), paths["rentals"]
            )

    def settlement(self, rules: BusinessRules = RULES) -> DataFrame:
        """Return the ``charge``, amount ``paid``, ``status`` and ``covered_at`` per rental id.

        The charge is the film's rental rate plus any late return fee. The status is unknown if the
        charge is null, and otherwise unpaid, short, over or settled. ``covered_at`` is the first
        payment date from which the running total paid stayed at or above the charge; payments with
        the same timestamp are applied together.
        """
        is_hot = self._is_split()
        charge = col("charge")
        paid = col("paid")
        totals = self._lane_totals(~is_hot, rules).drop("lane")
        if self._layers.notes["split"]:
            lanes_by_rental = self._lane_totals(is_hot, rules).groupBy(
                "rental_id", "charge"
            )
            sums = F.sum("nb_payments"), or_zero(F.sum("paid"))
            totals = totals.union(
                lanes_by_rental.agg(*sums, F.min("first"), F.max("last_needed"))
            )
        status = (
            when(charge.isNull(), "unknown")
            .when(col("nb_payments") == 0, "unpaid")
            .when(paid < charge, "short")
            .when(paid > charge, "over")
            .otherwise("settled")
        )
        covered_at = when(paid >= charge, coalesce("last_needed", "first")).alias(
            "covered_at"
        )
        return totals.select(
            "rental_id", charge, "nb_payments", paid, status.alias("status"), covered_at
        )

    def paid_measures(self, as_of: date, rules: BusinessRules = RULES) -> DataFrame:
        """Return each payment for a rental of a known film, with its duration and late fee."""
        rentals = self._read("rentals").where(isnotnull("film_id"))
        rental_payments = rentals.join(
            self._read("payments").hint("merge"), list(_JOIN_KEY)
        )
        return facts.select_payment_measures(
            facts.with_measures(rental_payments, as_of, rules)
        )

    def _lane_totals(self, predicate: Column, rules: BusinessRules) -> DataFrame:
        fee = late_fee(
            days_between("rental_date", "return_date"), col("allowed_days"), rules
        )
        rentals, payments = (self._read(name).where(predicate) for name in _SCHEMAS)
        date_if_underpaid = when(
            col("paid_before") < col("charge"), col("payment_date")
        )
        return (
            rentals.withColumn("charge", (col("rental_rate") + fee).cast(TOTAL_TYPE))
            .join(payments.hint("merge"), list(_JOIN_KEY), "left")
            .groupBy(*_JOIN_KEY, "charge")
            .agg(
                count("payment_id").alias("nb_payments"),
                or_zero(F.sum("amount")).alias("paid"),
                F.min("payment_date").alias("first"),
                F.max(date_if_underpaid).alias("last_needed"),
            )
        )

    def _is_split(self) -> Column:
        return col("rental_id").isin(self._notes()["split"])

    def _read(self, table: str) -> DataFrame:
        bucket_spec = BucketSpec(self._notes()["buckets"], _JOIN_KEY)
        return bucket_spec.read(
            self._spark, self._layers.latest_path(table), _SCHEMAS[table]
        )

    def _notes(self) -> dict:
        if not self._layers.notes:
            raise FileNotFoundError(
                f"no rentals and payments have been stored at {self._path}"
            )
        return self._layers.notes


def _bucket_payments(
    source: Source, bucket_spec: BucketSpec, hot_ids: list[int], lane_size: int
) -> DataFrame:
    """Deduplicate and bucket the payments. Only those of hot rentals need additional shuffles."""
    payments = source.payments.where(isnotnull("rental_id")).select(
        "rental_id", "payment_id", "payment_date", col("amount").cast(MEASURE_TYPE)
    )
    # Sort refunds last within a timestamp, so the running total never drops below both its
    # opening and closing values for that timestamp.
    order_by = ["payment_date", desc("amount"), "payment_id"]
    is_hot = col("rental_id").isin(hot_ids)
    schema = _SCHEMAS["payments"]
    unsalted = bucket_spec.deal(
        _explode_lanes(payments.where(~is_hot), lit(0))
    ).distinct()
    paid_before = or_zero(
        F.sum("amount").over(preceding_rows_window(_JOIN_KEY, *order_by))
    )
    unsalted = unsalted.withColumn("paid_before", paid_before).to(schema)
    if not hot_ids:
        return unsalted
    sum_columns = {"paid_before": col("amount"), "place": lit(1)}
    salted = with_preceding_sums(
        payments.where(is_hot).distinct(), ["rental_id"], order_by, **sum_columns
    )
    salted = salted.withColumn("lane", floor(col("place") / lane_size))
    return unsalted.union(bucket_spec.deal(salted.to(schema)))


def _replicate_rentals(
    source: Source, bucket_spec: BucketSpec, payments: DataFrame
) -> DataFrame:
    """Return a row for lane 0 of every rental and for every lane used by the stored payments."""
    hot_copies = HotKeys.of(source.rentals, "inventory_id")
    rentals = hot_copies.join(
        facts.get_distinct_rentals(source),
        copies_with_film(source),
        "rental_id",
        "left",
    )
    # Safe to broadcast: only hot keys have additional lanes, and the number of hot keys is capped.
    max_lanes = (
        payments.where("lane > 0").groupBy("rental_id").agg(F.max("lane").alias("last"))
    )
    replicated = _explode_lanes(
        rentals.join(broadcast(max_lanes), "rental_id", "left"), zeroifnull("last")
    )
    combined = replicated.unionByName(
        payments.select(*_JOIN_KEY).distinct(), allowMissingColumns=True
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in _SCHEMAS["rentals"].names
        if name not in _JOIN_KEY
    )
    return bucket_spec.deal(combined).groupBy(*_JOIN_KEY).agg(*agg_exprs)


def _explode_lanes(df: DataFrame, max_lane: Column) -> DataFrame:
    return df.withColumn("lane", explode(sequence(lit(0), max_lane)))
