"""A persisted aggregate that is updated incrementally with each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from reelmart.sources.scratch import materialize_with_metrics, temporary_folder
from reelmart.sources.tables import Table

# Target number of rows (existing plus new) that each merge task holds in memory.
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class IncrementalAggregate:
    """A table with one row per ``order_by`` key, maintained by a merge function.

    ``merge`` combines rows with the same key and must be associative and commutative. A batch
    rewrites only the files that contain its keys.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame]

    def add(self, rows: DataFrame, batch: int) -> None:
        """Merge a micro-batch and record its ID in the same commit. Replays are ignored."""
        if batch <= self.table.state().last_batch:
            return
        with temporary_folder(self.table.spark) as temp_dir:
            updates_df, update_count = materialize_with_metrics(
                self.merge(rows), count("*"), folder=temp_dir
            )

            # Keys are unique on each side, so map-side aggregation would only waste memory.
            def merge_updates(existing_df: DataFrame) -> DataFrame:
                num_partitions = (
                    existing_df.count() + update_count
                ) // ROWS_PER_TASK + 1
                return self.merge(
                    existing_df.unionByName(updates_df).repartition(
                        num_partitions, *self.table.order_by
                    )
                )

            self.table.rewrite(
                updates_df.select(*self.table.order_by), merge_updates, batch
            )
        self.table.compact()

    def read(self) -> DataFrame:
        """Read the current aggregate."""
        return self.table.read()
