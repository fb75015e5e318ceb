"""Column expressions for arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, lit


def distinct_non_null(values: Column | str) -> Column:
    """Remove nulls and duplicates from an array. Supports codegen, unlike ``array_compact``."""
    return array_except(values, array(lit(None)))
