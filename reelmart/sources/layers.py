"""Append-only job state, where each run adds a layer without rewriting earlier ones."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.sources.commits import CommitLog
from reelmart.sources.extracts import extract_path
from reelmart.sources.literals import empty_dataframe

# Layer count at which a job should compact, to limit the number of files readers open.
DEEPEST = 32


class LayerStore:
    """One directory of named Parquet tables per run, committed atomically with the run metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self.log = CommitLog(spark, path)
        self._entry = self.log.latest() or {"folders": [], "base": 0, "notes": {}}

    @property
    def notes(self) -> dict:
        """Metadata recorded by the latest run, or an empty dict before the first run."""
        return self._entry["notes"]

    def __len__(self) -> int:
        return len(self._entry["folders"])

    def is_deep(self) -> bool:
        """Return whether the next run should compact the layers."""
        return len(self) - self._entry["base"] >= DEEPEST

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table from the last compacted layer onwards. Supports partitioned tables."""
        layer_dfs = [
            self._scan([path], schema)
            for path in self._paths(table, self._entry["base"])
        ]
        return (
            reduce(DataFrame.union, layer_dfs)
            if layer_dfs
            else empty_dataframe(self._spark, schema)
        )

    def read_latest(self, table: str, schema: StructType) -> DataFrame:
        """Read the latest snapshot of a table that each run writes in full."""
        return self._scan(self._paths(table, -1), schema)

    def read_history(self, table: str, schema: StructType) -> DataFrame:
        """Read all layers of a table that is never compacted."""
        return self._scan(self._paths(table, 0), schema)

    def latest_path(self, table: str) -> str:
        """Return a table's path in the latest layer."""
        return self._paths(table, -1)[0]

    @contextmanager
    def add(self, notes: dict, folded: bool = False) -> Iterator[str]:
        """Yield a new output directory and commit it as a layer with ``notes`` on success.

        Set ``folded`` for a compacted layer, which supersedes all earlier layers.
        """
        layer_name = f"layer-{uuid4().hex}"
        previous_entry = self._entry
        yield f"{self._path}/{layer_name}"
        new_entry = {
            "folders": [*previous_entry["folders"], layer_name],
            "base": len(self) if folded else previous_entry["base"],
            "notes": notes,
            "before": {
                "base": previous_entry["base"],
                "notes": previous_entry["notes"],
            },
        }
        self.log.commit(new_entry)
        self._entry = new_entry

    def pass_over_latest(self) -> None:
        """Roll back the latest layer in memory, when its run did not complete its other writes."""
        self._entry = {"folders": self._entry["folders"][:-1], **self._entry["before"]}

    def _paths(self, table: str, start_index: int) -> list[str]:
        layer_names = self._entry["folders"][start_index:]
        return [
            extract_path(f"{self._path}/{layer_name}", table)
            for layer_name in layer_names
        ]

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths)
