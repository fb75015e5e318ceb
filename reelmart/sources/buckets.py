"""Bucketed Parquet tables addressed by path instead of by catalog name.

Tables with the same bucketing can be joined and grouped on the bucket key without a shuffle. Spark
reads bucketing metadata only from a catalog, so each read or write temporarily registers the path
as an external table.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.sources import files


class BucketSpec(NamedTuple):
    """A specification for hash-partitioning rows into ``count`` buckets by ``key``."""

    count: int
    key: Sequence[str]

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket, so each bucket is written as a single file."""
        return df.repartition(self.count, *self.key)

    def write(self, df: DataFrame, path: str) -> None:
        """Write a bucketed table to a new directory. Repartition ``df`` with ``deal`` first."""
        writer = (
            df.write.format("parquet").bucketBy(self.count, *self.key).sortBy(*self.key)
        )
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, path=_absolute_path(df.sparkSession, path))

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a table written with this bucket spec by any Spark session."""
        bucket_columns = ", ".join(self.key)
        location = _absolute_path(spark, path)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet CLUSTERED BY ({bucket_columns}) "
                f"SORTED BY ({bucket_columns}) INTO {self.count} BUCKETS LOCATION '{escaped_location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table_name = f"reelmart_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _absolute_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path, since the catalog resolves relative paths against its own directory."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()
