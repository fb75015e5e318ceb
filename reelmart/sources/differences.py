"""File-level change detection between a table's current state and an earlier commit."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit

from reelmart.sources import files
from reelmart.sources.literals import empty_dataframe
from reelmart.sources.tables import Table


class TableDiff(NamedTuple):
    """Rows from added and removed data files. A rewritten row appears in both."""

    gained: DataFrame
    lost: DataFrame

    def net(self, flag_col: str) -> DataFrame:
        """Return the symmetric difference, with ``flag_col`` set to true for removed rows."""
        changes_df = self.gained.withColumn(flag_col, lit(False)).union(
            self.lost.select("*", lit(True))
        )
        flag_aggs = bool_and(flag_col).alias(flag_col), bool_or(flag_col).alias(
            "_ever_lost"
        )
        grouped_df = changes_df.groupBy(*self.gained.columns).agg(*flag_aggs)
        return grouped_df.where(col(flag_col) == col("_ever_lost")).drop("_ever_lost")


def position(table: Table) -> list[str]:
    """Return the table's current parts, to use as a checkpoint for incremental reads."""
    return sorted(table.state().parts)


def diff_since(table: Table, checkpoint: Collection[str]) -> TableDiff:
    """Return the changes since an earlier ``position``, whose files must still exist."""
    previous_parts = set(checkpoint)
    current_parts = set(position(table))
    added = _list_data_files(table, current_parts - previous_parts)
    removed = _list_data_files(table, previous_parts - current_parts)
    return TableDiff(
        _read_data_files(table, added - removed),
        _read_data_files(table, removed - added),
    )


def read_written_since(table: Table, checkpoint: Collection[str]) -> DataFrame:
    """Read all rows inserted or updated since a ``position``. May include unchanged rows.

    Superseded files are not required.
    """
    new_parts = set(position(table)) - set(checkpoint)
    return _read_data_files(table, {f"{table.path}/{part}" for part in new_parts})


def _list_data_files(table: Table, parts: set[str]) -> set[str]:
    data_files = set()
    for path in (f"{table.path}/{part}" for part in parts):
        if path.endswith(".parquet"):
            data_files.add(path)
        else:
            data_files.update(
                f"{path}/{name}" for name in files.parquet_files(table.spark, path)
            )
    return data_files


def _read_data_files(table: Table, paths: set[str]) -> DataFrame:
    if not paths:
        return empty_dataframe(table.spark, table.schema)
    reader = table.spark.read.schema(table.schema).option("basePath", table.path)
    return reader.parquet(*paths).select(table.schema.names)
