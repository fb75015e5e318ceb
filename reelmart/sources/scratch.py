"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are kept there rather than on executors, so they survive the loss of one.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelmart.sources import files

_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's shared scratch directory.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="reelmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/reelmart-{label}-{uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for a named output under ``output_dir``, or a new scratch path if unset."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the scratch root and delete it on exit."""
    folder = new_scratch_path(spark, "temporary")
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def released_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results materialized within this context on exit."""
    with temporary_folder(spark) as folder:
        token = _steps_folder.set(folder)
        try:
            yield
        finally:
            _steps_folder.reset(token)


def releasing_steps(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its output and then delete its intermediate results.

    Also triggers a JVM garbage collection to release shuffle files and broadcasts. Spark cleans
    those up only after their plans are garbage collected, which can otherwise take half an hour.
    The operator's first argument must be a DataFrame.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        result_dir = _steps_folder.get() or new_scratch_path(spark, "result")
        with released_steps(spark):
            result_df = materialize(operator(df, *args, **kwargs), result_dir)
        spark._jvm.System.gc()
        return result_df

    return wrapper


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame. This is the fastest option if it will be read in full."""
    sc = df.sparkSession.sparkContext
    root = get_scratch_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint()


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet under ``folder`` or in scratch storage, and read it back.

    Unlike a checkpoint, this gives downstream steps column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    folder = folder or _steps_folder.get()
    path = f"{folder}/{uuid4().hex}" if folder else new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *metrics: Column, folder: str | None = None
) -> tuple:
    """Return the materialized DataFrame, followed by the metrics observed during the write."""
    observation = Observation()
    names = [f"value_{index}" for index in range(len(metrics))]
    aliased_metrics = (metric.alias(name) for metric, name in zip(metrics, names))
    materialized_df = materialize(df.observe(observation, *aliased_metrics), folder)
    return materialized_df, *(observation.get[name] for name in names)


class IterationMaterializer:
    """Materializes each iteration of a loop, deleting the previous one after the write."""

    def __init__(self):
        self._folder = None

    def advance(self, df: DataFrame, *metrics: Column) -> tuple:
        """Like ``materialize_with_metrics``, but invalidates the previous iteration's DataFrame."""
        spark = df.sparkSession
        previous_dir = self._folder
        steps_dir = _steps_folder.get()
        self._folder = (
            f"{steps_dir}/{uuid4().hex}"
            if steps_dir
            else new_scratch_path(spark, "state")
        )
        result = materialize_with_metrics(df, *metrics, folder=self._folder)
        if previous_dir:
            fs, hadoop_path = files.resolve_hadoop_path(spark, previous_dir)
            fs.delete(hadoop_path, True)
        return result
