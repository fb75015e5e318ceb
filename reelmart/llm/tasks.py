"""Run NumPy code inside Spark tasks on slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.llm.columns import flatten_struct, temp_column_name
from reelmart.llm.worker_memory import task_memory
from reelmart.sources import files
from reelmart.sources.scratch import new_scratch_path

# Intermediate arrays are tens of times larger than the input text, so split Spark's batches into
# slices of roughly this many bytes or list elements. An oversized value gets its own slice.
SLICE_SIZE = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_library = WeakSet()


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``input_col``.

    Only ``input_col`` is sent to the Python worker, and no shuffle is required.
    """
    _prepare_session(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_memory():
            for values in batches:
                for row_slice in iter_slices(values, slice_size):
                    yield _to_record_batch(
                        compute(values[row_slice]), arrow_schema
                    ).to_struct_array()

    # Wrap the UDF in explode so that filtering on its result does not evaluate it a second time.
    result_col = temp_column_name()
    return flatten_struct(
        df.withColumn(result_col, explode(array(compute_udf(input_col)))), result_col
    )


def map_batches(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
) -> DataFrame:
    """Map each partition's batches with ``compute``, which yields columns matching ``schema``."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_memory():
            for columns in compute(batches):
                yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of roughly ``slice_size`` over an array of strings, lists or structs of them."""
    slice_ids = np.cumsum(_get_value_sizes(values), dtype=np.int64) // slice_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(values)]))


def limit_batch_bytes(spark: SparkSession, max_bytes: int) -> None:
    """Limit Arrow batches to roughly ``max_bytes``, unless the session already sets a limit.

    The setting must be session-wide because the caller decides when an operator's plan executes.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, max_bytes)


def _get_value_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_get_value_sizes, values.flatten()))
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _prepare_session(spark: SparkSession) -> None:
    # The JVM and Python hold several copies of each batch, so limit batches to a few slices.
    limit_batch_bytes(spark, 2 * SLICE_SIZE)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors. If it runs from an archive, it is already shipped."""
    sc = spark.sparkContext
    if sc in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    file_system, zip_path = files.resolve_hadoop_path(
        spark, f"{new_scratch_path(spark, 'library')}.zip"
    )
    stream = file_system.create(zip_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(file_system.makeQualified(zip_path).toString())
    _contexts_with_library.add(sc)
