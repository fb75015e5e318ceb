"""Access to the operational tables and the Parquet extracts they are usually loaded from."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelmart.concurrency import run_concurrently
from reelmart.sources.files import compressed_writer
from reelmart.sources.schemas import SOURCE_SCHEMAS


class ExtractError(ValueError):
    """Raised when an extract is missing or does not match its declared schema."""


class Source:
    """Lazily loaded operational tables, exposed as attributes such as ``source.rentals``.

    The data is raw: foreign keys may be orphaned, and rentals, payments, customer history and film
    changes may contain duplicates.
    """

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = cache(read_table)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(f"the source has no table named {name}")
        return self.table(name)

    def replace(self, **overrides: DataFrame) -> Source:
        """Return a new source with the named tables replaced by the given DataFrames."""
        return Source(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.table(name),
        )


def extract_path(folder: str, table: str) -> str:
    """Return the path of a table's extract, which may be a Parquet file or directory."""
    return f"{folder}/{table}.parquet"


def read_extracts(spark: SparkSession, folder: str) -> Source:
    """Read a directory of extracts using their declared schemas."""
    return Source(
        spark,
        lambda table: spark.read.schema(SOURCE_SCHEMAS[table]).parquet(
            extract_path(folder, table)
        ),
    )


def read_verified_extracts(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> Source:
    """Read the extracts, raising ``ExtractError`` if any of ``tables`` fails schema validation.

    Parquet reads a missing column as nulls, so jobs that persist their input validate it first.
    """
    run_concurrently(
        spark, [partial(_verify_extract, spark, folder, table) for table in tables]
    )
    return read_extracts(spark, folder)


def land_extract(rows: DataFrame, folder: str, table: str) -> DataFrame:
    """Write rows as a new extract and read them back. Fails if the extract already exists."""
    path = extract_path(folder, table)
    compressed_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _verify_extract(spark: SparkSession, folder: str, table: str) -> None:
    path = extract_path(folder, table)
    try:
        actual_types = dict(spark.read.parquet(path).dtypes)
    except AnalysisException as error:
        raise ExtractError(
            f"table {table} is missing or unreadable at {path}"
        ) from error
    mismatches = []
    for field in SOURCE_SCHEMAS[table]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            mismatches.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            mismatches.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if mismatches:
        raise ExtractError(f"table {table} at {path}: {'; '.join(mismatches)}")
