"""Parse editors' JSON film records and validate them against the catalogue's constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from reelmart.functions.text import split_comma_separated
from reelmart.quality import conform as records
from reelmart.quality.rules import domain_violation_conditions, required_columns
from reelmart.sources.schemas import SOURCE_DEFAULTS, SOURCE_SCHEMAS

# Fields of the JSON payload, in validation order.
ATTRIBUTE_FIELDS = (
    "release_year",
    "rental_duration",
    "rental_rate",
    "replacement_cost",
    "rating",
    "special_features",
)


def conform(changes: DataFrame) -> DataFrame:
    """Parse each distinct insert or update, recording its first failed check in ``reject_reason``.

    Omitted fields take their defaults, while explicit nulls stay null. Numbers may be quoted and
    are rounded half up. A rejected record keeps its raw text, and its typed fields are all null.
    """
    typed = records.conform_to_schema(
        changes.where(col("op").isin("insert", "update")).distinct(),
        coalesce("other_fields", lit("{}")),
        StructType([SOURCE_SCHEMAS["films"][name] for name in ATTRIBUTE_FIELDS]),
        SOURCE_DEFAULTS["films"],
        required_columns("films"),
    )
    domain_violations = domain_violation_conditions("films")
    reject_conditions = {
        "json": array_contains("invalid", "json"),
        "title": col("title").isNull(),
        **{
            name: array_contains("invalid", name) | domain_violations.get(name, False)
            for name in ATTRIBUTE_FIELDS
        },
    }
    reason = coalesce(
        *(when(condition, name) for name, condition in reject_conditions.items())
    )
    is_valid = col("reject_reason").isNull()
    return typed.withColumns(
        {"reject_reason": reason, "special_features": parse_special_features()}
    ).select(
        *changes.columns,
        *(when(is_valid, col(name)).alias(name) for name in ATTRIBUTE_FIELDS),
        "reject_reason",
    )


def parse_special_features() -> Column:
    """Parse the comma-separated ``special_features`` into a sorted array of distinct values."""
    return sort_array(array_distinct(split_comma_separated(col("special_features"))))
