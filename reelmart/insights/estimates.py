"""Approximate aggregates that use mergeable sketches and partial counts to avoid sorting rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    year,
)

from reelmart.analytics.measures import nb_rentals
from reelmart.functions.dates import key_date, month_label, month_start, year_label
from reelmart.sources.entities import distinct_rentals, film_rentals
from reelmart.sources.extracts import Source
from reelmart.warehouse.star import StarSchema

# 2^14 HyperLogLog registers take 16 kB at most and give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# A heavy hitter accounts for at least 1 / HEAVY_HITTER_ONE_IN of a year's rentals.
HEAVY_HITTER_ONE_IN = 200


def customer_sketches(star: StarSchema) -> DataFrame:
    """Compute the fact count and a HyperLogLog sketch of customers per month and category."""
    month = month_start(key_date(col("date_key"))).alias("month_start")
    return star.fact_rental.groupBy(month, "category").agg(
        nb_rentals(), hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate monthly, yearly and all-time distinct customers per category."""
    periods = array(month_label("month_start"), year_label("month_start"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period", "category")
        .agg(
            F.sum("nb_rentals").alias("nb_rentals"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def estimate_duration_quantiles(source: Source) -> DataFrame:
    """Estimate duration quantiles of returned rentals, in seconds, by category and allowed days."""
    duration_seconds = (col("return_date") - col("rental_date")).cast("bigint")
    quantiles = percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        film_rentals(source, duration_seconds.alias("seconds"))
        .where(col("seconds").isNotNull() & col("category").isNotNull())
        .groupBy("category", "allowed_days")
        .agg(count("*").alias("nb_rentals"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def find_heavy_hitter_films(
    source: Source, share_denominator: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Find films that account for at least ``1 / share_denominator`` of a year's rentals.

    Deduplication and the inventory join already reduce the rentals to partial counts. Summing
    them is cheaper than building a frequency sketch, so ``approx_rentals`` is exact.
    """
    film_counts = (
        distinct_rentals(source, "inventory_id", year("rental_date").alias("year"))
        .groupBy("year", "inventory_id")
        .count()
        .join(source.inventory, "inventory_id")
        .groupBy("year", "film_id")
        .agg(F.sum("count").alias("approx_rentals"))
    )
    yearly_totals = film_counts.groupBy("year").agg(
        F.sum("approx_rentals").alias("year_rentals")
    )
    is_heavy_hitter = col("approx_rentals") * share_denominator >= col("year_rentals")
    return film_counts.join(broadcast(yearly_totals), "year").where(is_heavy_hitter)
