"""Parquet tables with schema enforcement and atomic append, replace and merge operations."""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring_index
from pyspark.sql.types import StructType

from reelmart.operators.id_sets import build_bitmap
from reelmart.operators.membership import split_by_bloom_filter
from reelmart.sources import files
from reelmart.sources.commits import CommitLog, VersionedOutput
from reelmart.sources.literals import empty_dataframe
from reelmart.sources.pruning import build_id_range_filter

# Parts below this size are compacted once they span more than SMALL_WRITE_LIMIT writes.
SMALL_PART_BYTES = 2**20
SMALL_WRITE_LIMIT = 64
# Merges rewrite whole files, so cap the file size.
ROWS_PER_FILE = 2_000_000

# Serialized names of the ``TableState`` fields in commit files.
_STATE_NAMES = ("folders", "highest_key", "last_batch")


class TableState(NamedTuple):
    """Commit metadata: the size of each part in bytes, and the key and batch high-water marks.

    A part is a directory from one write, or a single file once a merge has replaced any siblings.
    """

    parts: Mapping[str, int]
    highest_key: int = 0
    last_batch: int = -1


class Table:
    """A directory of Parquet files with a declared schema.

    ``key`` is a surrogate key column. Each commit records its maximum so the next load need not
    scan for it. ``partition_by`` lists low-cardinality columns of numbers, booleans or simple
    strings. Files are range-partitioned by ``order_by``, which defaults to the key, so selective
    ID lookups read only a few files.

    An instance sees a snapshot of the table taken on first use, plus its own commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str | None = None,
        partition_by: Sequence[str] = (),
        order_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.partition_by = tuple(partition_by)
        self.order_by = tuple(order_by or ([key] if key else []))
        self.log = CommitLog(spark, path)
        self._own_folders = set()

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even if it has no rows."""
        return self.log.latest() is not None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(TableState({}))

    def state(self) -> TableState:
        """Return the latest committed state, raising ``ValueError`` on a schema mismatch."""
        entry = self.log.latest()
        if entry is None:
            return TableState({})
        expected_schema = self.schema.simpleString()
        if entry["schema"] != expected_schema:
            raise ValueError(
                f"{self.path} holds {entry['schema']}, not {expected_schema}"
            )
        return TableState(*(entry["state"][name] for name in _STATE_NAMES))

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not change the returned DataFrame."""
        return self._read(self.state().parts)

    def append(self, rows: DataFrame, batch: int | None = None) -> int:
        """Append rows and return the row count. ``batch`` records their micro-batch ID.

        The rows are not shuffled, so they should already be range-partitioned by ``order_by``.
        """
        return self._write(rows, self.state().parts, batch)

    def replace(self, rows: DataFrame, batch: int | None = None) -> int:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self._write(self._in_ranges(rows), {}, batch)

    def merge(self, rows: DataFrame, on: str, removed: DataFrame | None = None) -> None:
        """Upsert ``rows`` by the unique key ``on``, and delete the keys in ``removed``.

        Both inputs are evaluated more than once, so they should be cheap to read.
        """
        keys_df = (
            rows.select(on)
            if removed is None
            else rows.select(on).union(removed.select(on))
        )
        keys_df = keys_df.withColumn(on, col(on).cast(self.schema[on].dataType))

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            candidates_df, unmatched_df = split_by_bloom_filter(
                existing_df, keys_df, on
            )
            unchanged_df = unmatched_df.unionByName(
                candidates_df.join(keys_df, on, "left_anti")
            )
            return unchanged_df.unionByName(rows.select(self.schema.names))

        self.rewrite(keys_df, apply_changes)

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Rewrite the files containing any key in ``keys_df`` by applying ``transform`` to them.

        All other files are left untouched. The first column of ``keys_df`` must be an integer.
        """
        matched_files = self._files_holding(keys_df)
        retained_parts = dict(self.state().parts)
        for folder in {
            name.rpartition("/")[0] for name in matched_files
        } & retained_parts.keys():
            del retained_parts[folder]
            file_sizes = files.parquet_files(self.spark, f"{self.path}/{folder}")
            retained_parts |= {
                f"{folder}/{name}": size for name, size in file_sizes.items()
            }
        retained_parts = {
            name: size
            for name, size in retained_parts.items()
            if name not in matched_files
        }
        self._write(
            self._in_ranges(transform(self._read(matched_files))), retained_parts, batch
        )

    def compact(self, limit: int = SMALL_WRITE_LIMIT) -> None:
        """Compact small parts into sorted files once they span more than ``limit`` writes."""
        parts = self.state().parts
        large_parts = {
            name: size for name, size in parts.items() if size >= SMALL_PART_BYTES
        }
        small_parts = parts.keys() - large_parts.keys()
        if len({name.partition("/")[0] for name in small_parts}) > limit:
            self._write(self._in_ranges(self._read(small_parts)), large_parts)

    def purge(self) -> list[str]:
        """Delete unreferenced files written by this instance; return the other unreferenced paths.

        Readers that started before the last commit may fail afterwards. Files from earlier runs
        are never deleted here, so a misconfigured path cannot cause data loss.
        """
        parts, unreferenced_paths = self.state().parts, []
        for name in files.parquet_files(self.spark, self.path) if self.exists() else ():
            if name in parts or name.rpartition("/")[0] in parts:
                continue
            if name.partition("/")[0] in self._own_folders:
                fs, hadoop_path = files.resolve_hadoop_path(
                    self.spark, f"{self.path}/{name}"
                )
                fs.delete(hadoop_path, False)
            else:
                unreferenced_paths.append(f"{self.path}/{name}")
        return unreferenced_paths

    def _read(self, parts: Collection[str]) -> DataFrame:
        if not parts:
            return empty_dataframe(self.spark, self.schema)
        return self._scan(parts).select(self.schema.names)

    def _scan(self, parts: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{part}" for part in parts))

    def _files_holding(self, keys_df: DataFrame) -> set[str]:
        parts = self.state().parts
        if not parts:
            return set()
        relative_path = substring_index(
            "_metadata.file_path", "/", -len(self.partition_by) - 2
        )
        id_column, *other_keys = keys_df.columns
        candidates_df = (
            self._scan(parts)
            .where(build_id_range_filter(keys_df, id_column))
            .withColumn("_file", relative_path)
        )
        key_bitmap_df = build_bitmap(keys_df, id_column, *other_keys).withColumnRenamed(
            "bits", "wanted"
        )
        joined_df = build_bitmap(candidates_df, id_column, *other_keys, "_file").join(
            key_bitmap_df, ["id_range", *other_keys]
        )
        matched_files_df = joined_df.where("(bits & wanted) != 0").select("_file")
        return {row[0] for row in matched_files_df.distinct().collect()}

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(self.schema.names)
        return rows.repartitionByRange(*self.order_by) if self.order_by else rows

    def _write(
        self, rows: DataFrame, kept: Mapping[str, int], batch: int | None = None
    ) -> int:
        """Write rows to a new directory and commit it along with the existing parts in ``kept``."""
        state = self.state()
        folder = f"write=w{uuid4().hex}"
        self._own_folders.add(folder)
        observation = Observation()
        highest_key = F.max(self.key or lit(0)).alias("highest_key")
        typed_df = rows.select(self.schema.names).to(self.schema)
        observed_df = typed_df.observe(
            observation, count("*").alias("rows"), highest_key
        )
        if self.order_by:
            observed_df = observed_df.sortWithinPartitions(
                *self.partition_by, *self.order_by
            )
        writer = files.compressed_writer(observed_df).option(
            "maxRecordsPerFile", ROWS_PER_FILE
        )
        writer.partitionBy(*self.partition_by).parquet(f"{self.path}/{folder}")

        parts = dict(kept)
        if observation.get["rows"]:
            for name in self._partition_folders(folder):
                parts[name] = files.size(self.spark, f"{self.path}/{name}")
        highest_key = max(state.highest_key, observation.get["highest_key"] or 0)
        self._commit(
            TableState(parts, highest_key, state.last_batch if batch is None else batch)
        )
        return observation.get["rows"]

    def _partition_folders(self, folder: str) -> list[str]:
        folders = [folder]
        for column in self.partition_by:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in files.list_names(self.spark, f"{self.path}/{parent}")
                if name.startswith(f"{column}=")
            ]
        return folders

    def _commit(self, state: TableState) -> None:
        serialized_state = dict(zip(_STATE_NAMES, state))
        self.log.commit(
            {"schema": self.schema.simpleString(), "state": serialized_state}
        )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Replace a job's previous output, regardless of its schema, and read the new version back."""
    output = VersionedOutput(rows.sparkSession, path)
    with output.publish() as folder:
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(output.current())


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version written to ``path`` by ``store``."""
    return spark.read.parquet(VersionedOutput(spark, path).current())
