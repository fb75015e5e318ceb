"""Ingest raw extracts: deduplicate rows and quarantine those that violate a constraint."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from reelmart.concurrency import run_concurrently
from reelmart.functions.arrays import distinct_non_null
from reelmart.quality.checks import find_broken_references
from reelmart.quality.rules import FOREIGN_KEYS, domain_violation_conditions, id_column
from reelmart.quality.screening import open_validated_table, write_validated_rows
from reelmart.sources.extracts import ExtractError, Source
from reelmart.sources.schemas import COUNT, SOURCE_SCHEMAS, TEXT, columns

INGESTED_TABLES = (
    "addresses",
    "stores",
    "staff",
    "customers",
    "films",
    "actors",
    "film_actors",
    "inventory",
    "rentals",
    "payments",
)
_SCREENING_COLUMNS = columns(times_sent=COUNT, broken_rules=ArrayType(TEXT))


def ingest(source: Source, ingest_dir: str) -> DataFrame:
    """Validate and write each table, overwriting any previous run, and return row counts."""

    def ingest_table(table: str) -> DataFrame:
        df = validate_rows(source, table)
        stored = write_validated_rows(
            df, size("broken_rules") > 0, f"{ingest_dir}/{table}"
        )
        rows_read = coalesce(F.sum("times_sent"), lit(0))
        return stored.agg(
            lit(table).alias("table_name"),
            rows_read.alias("rows_read"),
            (rows_read - count("*")).alias("repeats"),
            count_if("quarantined").alias("quarantined"),
            count_if(~col("quarantined")).alias("loaded"),
        )

    reports = run_concurrently(
        source.spark, [partial(ingest_table, table) for table in INGESTED_TABLES]
    )
    return reduce(DataFrame.union, reports)


def validate_rows(source: Source, table: str) -> DataFrame:
    """Return a table's distinct rows, unchanged, with their occurrence counts and violated rules.

    Foreign keys are checked against the raw parent tables, so quarantine does not cascade.
    """
    column_names = SOURCE_SCHEMAS[table].names
    df = source.table(table).groupBy(*column_names).agg(count("*").alias("times_sent"))
    conditions = domain_violation_conditions(table)
    if foreign_keys := FOREIGN_KEYS.get(table):
        # Include the row's own id in the join key to avoid skew from hot or null foreign keys.
        join_key = struct(*dict.fromkeys([id_column(table), *foreign_keys])).alias(
            "links"
        )
        orphans = find_broken_references(source, table, join_key).groupBy("links")
        fk_violations = orphans.agg(collect_set("rule").alias("orphaned"))
        df = df.select("*", join_key).join(fk_violations, "links", "left")
        conditions |= {
            column: array_contains("orphaned", column) for column in foreign_keys
        }
    violated = array(*(when(condition, rule) for rule, condition in conditions.items()))
    return df.select(
        *column_names, "times_sent", distinct_non_null(violated).alias("broken_rules")
    )


def read_accepted(spark: SparkSession, ingest_dir: str) -> Source:
    """Return the rows accepted by ``ingest`` as a source for downstream jobs."""

    def read_table(table: str) -> DataFrame:
        df = _read_ingested_table(spark, ingest_dir, table).where(~col("quarantined"))
        return df.select(SOURCE_SCHEMAS[table].names)

    return Source(spark, read_table)


def quarantined(spark: SparkSession, ingest_dir: str, table: str) -> DataFrame:
    """Return the rows of a table that ``ingest`` quarantined, with their ``broken_rules``."""
    return (
        _read_ingested_table(spark, ingest_dir, table)
        .where("quarantined")
        .drop("quarantined")
    )


def _read_ingested_table(spark: SparkSession, ingest_dir: str, table: str) -> DataFrame:
    schema = StructType([*SOURCE_SCHEMAS[table], *_SCREENING_COLUMNS])
    stored = open_validated_table(spark, f"{ingest_dir}/{table}", schema)
    if not stored.exists():
        raise ExtractError(f"table {table} has not been ingested into {ingest_dir}")
    return stored.read()
