"""Shared test helpers, including comparison of Spark results against DuckDB."""

import json
import math
import os
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from reelmart.sources.extracts import extract_path
from reelmart.sources.schemas import SOURCE_SCHEMAS

# Make Spark shuffle and partition small inputs the way it would large ones.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def sample_dir(scale_factor: str) -> str:
    """Return the sample extract directory for a scale factor, such as sf0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each extract in ``source_dir`` registered as a view."""
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        path = Path(extract_path(source_dir, table))
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(table)
    return connection


def assert_same_rows(
    actual_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that a DataFrame and a DuckDB query have the same columns and rows.

    Row order is ignored and doubles are compared with a tolerance. Return the row count.
    """
    result = connection.execute(sql)
    assert actual_df.columns == [column[0] for column in result.description]
    expected = sorted(map(_plain, result.fetchall()), key=_row_sort_key)
    actual = sorted(map(_plain, actual_df.collect()), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    return len(actual)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        map(_plain, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def make_wide_rows(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate rows with a zero-based ``id`` and a 128-byte ``text`` that compresses poorly."""
    return spark.range(0, num_rows, 1, 2).selectExpr(
        "id", "sha2(string(id), 512) AS text"
    )


def get_final_plan(rows: DataFrame) -> str:
    """Execute a DataFrame and return the final physical plan after adaptive query execution."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()


def largest_task_share(rows: DataFrame, at_least: int) -> float:
    """Execute a DataFrame and return the largest fraction of a shuffle's rows in one partition.

    Shuffles with fewer than ``at_least`` rows are ignored.
    """
    rows.collect()
    spark = rows.sparkSession
    shares = []
    pending_nodes = [rows._jdf.queryExecution().executedPlan().executedPlan()]
    while pending_nodes:
        node = pending_nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            pending_nodes.append(node.plan())
        pending_nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            shuffled_df = DataFrame(
                spark._jsparkSession.internalCreateDataFrame(
                    node.execute(), node.schema(), False
                ),
                spark,
            )
            partition_sizes = [
                size
                for _, size in shuffled_df.groupBy(spark_partition_id())
                .count()
                .collect()
            ]
            if sum(partition_sizes) >= at_least:
                shares.append(max(partition_sizes) / sum(partition_sizes))
    return max(shares)


class ShuffleMetrics(defaultdict):
    """Mapping from stage ID to the number of shuffle records read by each task.

    ``bytes`` is the total shuffle write size. ``task_memory`` is the highest peak execution
    memory of any task, in bytes, as used for sorts, aggregations and joins.
    """

    bytes = 0
    task_memory = 0

    def rows(self) -> int:
        """Return the total number of shuffle records read across all stages."""
        return sum(map(sum, self.values()))

    def largest_share(self, at_least: int) -> float:
        """Return the largest fraction of a stage's shuffle records read by one task.

        Stages with fewer than ``at_least`` records are ignored.
        """
        return max(
            max(counts) / sum(counts)
            for counts in self.values()
            if sum(counts) >= at_least
        )


@contextmanager
def logged_shuffles(spark: SparkSession, folder: Path) -> Iterator[ShuffleMetrics]:
    """Capture shuffle metrics for all jobs in the block, using an event log in ``folder``.

    The yielded metrics are populated only after the block exits.
    """
    spark_context = spark._jsc.sc()
    jvm = spark._jvm
    log_name = uuid4().hex
    shuffle_metrics = ShuffleMetrics(list)
    log_conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield shuffle_metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    with open(folder / log_name, encoding="utf-8") as event_log:
        for event in map(json.loads, event_log):
            if task_metrics := event.get("Task Metrics"):
                records_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                shuffle_metrics[event["Stage ID"]].append(records_read)
                shuffle_metrics.bytes += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                shuffle_metrics.task_memory = max(
                    shuffle_metrics.task_memory, task_metrics["Peak Execution Memory"]
                )


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it when the block exits."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _plain(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(expected) and found == expected
