"""Build small DataFrames from driver-side values, such as the row counts of a load."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from query plan literals, so reading it needs no Python worker."""
    records = array(
        *(struct(*(lit(value) for value in row)).cast(schema) for row in rows)
    )
    return spark.range(1, numPartitions=1).select(inline(records))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.range(0).select(inline(array(lit(None).cast(schema)))).limit(0)
