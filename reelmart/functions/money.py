"""Exact decimal arithmetic for monetary amounts and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

MEASURE_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(18,2)"
PERCENT_TYPE = "decimal(4,1)"


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def or_zero(amount: Column | str) -> Column:
    """Coalesce a null total to 0.00."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded half up to one decimal. 0/0 gives 0."""
    percentage = try_divide(part.cast("decimal(19,0)") * 100, whole)
    return coalesce(F.round(percentage, 1), lit(0)).cast(PERCENT_TYPE)
