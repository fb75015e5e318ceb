"""Small-file utilities for any file system Spark supports: HDFS, object stores or local disk."""

import os
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses the session's Parquet codec if set, and Zstandard otherwise."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
    return df.write.option("compression", codec or "zstd")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def parquet_files(spark: SparkSession, directory: str) -> dict[str, int]:
    """Recursively list Parquet files, mapping each relative path to its size in bytes."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    file_sizes = {}
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory():
            nested_sizes = parquet_files(spark, f"{directory}/{name}")
            file_sizes |= {
                f"{name}/{path}": size for path, size in nested_sizes.items()
            }
        elif name.endswith(".parquet"):
            file_sizes[name] = status.getLen()
    return file_sizes


def read_bytes(spark: SparkSession, path: str, offset: int, length: int) -> bytes:
    """Read up to ``length`` bytes from a file, starting at ``offset``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        stream.seek(offset)
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if it already exists.

    Only one concurrent writer succeeds on HDFS and on mounted file systems with hard links, since
    neither an HDFS rename nor a hard link overwrites. Object stores offer no such guarantee.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    try:
        if _try_hard_link(file_system, temp_path, hadoop_path):
            return
        if file_system.exists(hadoop_path) or not file_system.rename(
            temp_path, hadoop_path
        ):
            raise FileExistsError(path)
    finally:
        file_system.delete(temp_path, False)


def _try_hard_link(file_system, source_path, target_path) -> bool:
    """Try to hard link a local file. Return False if the target exists or links are unsupported."""
    if file_system.getUri().getScheme() != "file":
        return False
    try:
        os.link(
            *(
                file_system.makeQualified(path).toUri().getPath()
                for path in (source_path, target_path)
            )
        )
    except OSError:
        return False
    return True
