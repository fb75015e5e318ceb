"""Write validated rows to separate accepted and quarantined partitions in a single pass."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from reelmart.sources.schemas import BOOLEAN
from reelmart.sources.tables import Table


def open_validated_table(spark: SparkSession, path: str, schema: StructType) -> Table:
    """Open a table with the given schema plus a boolean ``quarantined`` partition column."""
    table_schema = StructType([*schema, StructField("quarantined", BOOLEAN)])
    return Table(spark, path, table_schema.toNullable(), partition_by=["quarantined"])


def write_validated_rows(df: DataFrame, is_quarantined: Column, path: str) -> DataFrame:
    """Overwrite the accepted and quarantined rows in one commit, and read them back."""
    table = open_validated_table(df.sparkSession, path, df.schema)
    table.replace(df.withColumn("quarantined", is_quarantined))
    return table.read()
