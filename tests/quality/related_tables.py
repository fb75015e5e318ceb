"""Synthetic tables containing only an id and every foreign key declared by the database.

Rows are specified as a mapping from ``(table, id)`` to the row's list of foreign key values.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.quality.rules import LOOKUP_REFERENCES, REFERENCES, ForeignKey
from reelmart.sources.literals import literal_rows

ALL_REFERENCES = REFERENCES + LOOKUP_REFERENCES
TABLE_NAMES = sorted({name for fk in ALL_REFERENCES for name in (fk.table, fk.parent)})


def get_foreign_keys(table: str) -> list[ForeignKey]:
    """Return the foreign keys declared on a table."""
    return [fk for fk in ALL_REFERENCES if fk.table == table]


def listed(rows_by_key: dict[tuple, list], table: str) -> list[tuple]:
    """Return a table's rows sorted by id."""
    return [
        (row_key[1], *rows_by_key[row_key])
        for row_key in sorted(rows_by_key)
        if row_key[0] == table
    ]


def build_tables(
    spark: SparkSession, rows_by_key: dict[tuple, list]
) -> dict[str, DataFrame]:
    """Build a DataFrame for each table, duplicating its first two rows."""

    def build_table(table: str) -> DataFrame:
        columns = ["id", *(fk.column for fk in get_foreign_keys(table))]
        schema = f"struct<{','.join(f'{column}:bigint' for column in columns)}>"
        return literal_rows(
            spark, listed(rows_by_key, table) + listed(rows_by_key, table)[:2], schema
        )

    return {table: build_table(table) for table in TABLE_NAMES}
