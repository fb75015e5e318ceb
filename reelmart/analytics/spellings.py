"""Case- and accent-insensitive aggregation by name.

The warehouse stores names as entered, so a city or category can have several spelling variants.
Variants are grouped at query time only; the stored values are never modified.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, zeroifnull

from reelmart.analytics.measures import sum_measures, nb_rentals, total_revenue
from reelmart.functions.money import or_zero
from reelmart.operators.collation import (
    CASE_ACCENT_INSENSITIVE,
    label_spelling_variants,
)
from reelmart.operators.joins import HotKeys, join_salted
from reelmart.sources.scratch import materialize
from reelmart.warehouse.schemas import PRIMARY_KEYS
from reelmart.warehouse.star import StarSchema

ATTRIBUTES = {
    "dim_customer": ("country", "city", "last_name"),
    "dim_film": ("category", "title"),
}


def compute_variant_totals(
    star: StarSchema, collation: str = CASE_ACCENT_INSENSITIVE
) -> DataFrame:
    """Compute spelling counts, dimension row counts and fact totals per attribute and variant group.

    Groups without facts have zero totals. Each fact is counted exactly once per attribute.
    """
    return reduce(
        DataFrame.union,
        (
            _compute_dimension_variant_totals(star, dimension, collation)
            for dimension in ATTRIBUTES
        ),
    )


def merge_spelling_variants(
    summary: DataFrame, star: StarSchema, collation: str = CASE_ACCENT_INSENSITIVE
) -> DataFrame:
    """Re-aggregate a summary, merging country and category variants under their canonical labels.

    All other columns must be additive, such as customer version counts by country.
    """
    dimensions = {"country": star.dim_customer, "category": star.dim_film}
    group_keys = [name for name in summary.columns if name in dimensions]
    normalised = summary
    for name in group_keys:
        labels = label_spelling_variants(
            dimensions[name].select(name).toDF("spelling"), collation
        )
        labelled = normalised.join(
            labels.select("spelling", "label").toDF(name, "label"), name, "left"
        )
        normalised = labelled.drop(name).withColumnRenamed("label", name)
    measure_fields = (field for field in summary.schema if field.name not in group_keys)
    measure_sums = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in measure_fields
    )
    return normalised.groupBy(*group_keys).agg(*measure_sums).select(summary.columns)


def _compute_dimension_variant_totals(
    star: StarSchema, dimension: str, collation: str
) -> DataFrame:
    primary_key = PRIMARY_KEYS[dimension]
    group_keys = ["attribute", "label"]
    attribute_values = getattr(star, dimension).unpivot(
        primary_key, ATTRIBUTES[dimension], "attribute", "spelling"
    )
    variants = materialize(
        label_spelling_variants(attribute_values, collation, ["attribute"])
    )
    variant_counts = variants.groupBy(*group_keys).agg(
        count("*").alias("spellings"), F.sum("rows").alias("dimension_rows")
    )
    labelled = join_salted(
        attribute_values, variants, ["attribute", "spelling"], primary_key
    ).select(primary_key, *group_keys)
    customer_totals = star.fact_rental.groupBy(primary_key, "customer_id").agg(
        total_revenue(), nb_rentals()
    )
    totals = (
        HotKeys.of(star.fact_rental, primary_key)
        .join(customer_totals, labelled, "customer_id")
        .groupBy(*group_keys)
        .agg(
            *sum_measures("total_revenue"),
            count_distinct("customer_id").alias("nb_customers"),
        )
    )
    return variant_counts.join(totals, group_keys, "left").select(
        *variant_counts.columns,
        zeroifnull("nb_rentals").alias("nb_rentals"),
        or_zero("total_revenue").alias("total_revenue"),
        zeroifnull("nb_customers").alias("nb_customers"),
    )
