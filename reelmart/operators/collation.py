"""Group spellings that are equal under a collation and pick a deterministic canonical label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, isnotnull, rtrim, struct

from reelmart.operators.joins import with_group_totals

# Unicode's default collation, comparing base letters only: case- and accent-insensitive.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def collation_key(
    text: Column | str, collation: str = CASE_ACCENT_INSENSITIVE
) -> Column:
    """Return ``text`` with trailing spaces trimmed and the given Spark collation applied."""
    return collate(rtrim(text), collation)


def label_spelling_variants(
    df: DataFrame,
    collation: str = CASE_ACCENT_INSENSITIVE,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each distinct non-null ``spelling`` with its ``rows`` count and canonical ``label``.

    Grouping by a collation alone would return whichever spelling a task read first. The label is
    instead the most frequent spelling, with ties going to the lowest in code point order. Variants
    are grouped separately for each value of ``group_cols``.
    """
    counts_df = df.where(isnotnull("spelling")).groupBy(*group_cols, "spelling").count()
    collated_df = counts_df.withColumn("alike", collation_key("spelling", collation))
    label = F.min(struct(-col("count"), "spelling"))["spelling"].alias("label")
    labelled_df = with_group_totals(collated_df, [*group_cols, "alike"], label)
    return labelled_df.select(
        *group_cols, "spelling", col("count").alias("rows"), "label"
    )
