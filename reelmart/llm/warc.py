"""Write pages as WARC archives, and read archives of any size in parallel.

Tasks open the archives through Arrow filesystems, so they can be stored on a shared mount, HDFS,
S3 or Google Cloud Storage.
"""

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring_index,
    when,
)

from reelmart.llm.columns import text_or_empty
from reelmart.llm.tasks import SLICE_SIZE, map_batches, iter_slices
from reelmart.llm.warc_format import Archive, encode_gzip_member
from reelmart.operators.joins import join_salted
from reelmart.sources import files
from reelmart.sources.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = "path string, offset long, headers map<string, string>, payload binary"
_RECORDS_PER_BATCH = 2000


def write_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    compression_level: int = 4,
) -> int:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the smallest ID become response records and
    the rest become revisit records. Duplicate rows produce duplicate records, a row with a null ID
    is always a response, and a null URL is written as ``about:blank``. Other columns are ignored,
    and empty input produces no records.

    ``output_dir`` must be new or empty. Each task writes a temporary file and renames it based on
    its partition ID, so task retries neither lose nor duplicate records.
    """
    spark = pages.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    hadoop_fs, hadoop_path = files.resolve_hadoop_path(spark, output_dir)
    hadoop_fs.mkdirs(hadoop_path)
    output_uri = hadoop_fs.makeQualified(hadoop_path).toString()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, path = _resolve_filesystem(output_uri)
        temp_path = f"{path}/.{uuid4().hex}.draft"
        record_count = 0
        with fs.open_output_stream(temp_path, buffer_size=SLICE_SIZE) as archive:
            for batch in chain([first_batch], batches):
                for row_slice in iter_slices(batch["block"]):
                    for row in batch[row_slice].to_pylist():
                        headers = {
                            name: value
                            for name, value in row["headers"].items()
                            if value
                        }
                        archive.write(
                            encode_gzip_member(headers, row["block"], compression_level)
                        )
                record_count += len(batch)
        fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06}.warc.gz")
        yield [[record_count]]

    records = _to_warc_records(
        _with_revisit_targets(pages, min_revisit_bytes), captured_at
    )
    return (
        map_batches(records, "written long", write_partition)
        .agg(F.sum("written"))
        .first()[0]
        or 0
    )


def read_records(
    spark: SparkSession, path: str, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files at ``path``, in splits of ``split_bytes``.

    Returns ``path``, ``offset``, ``headers`` (with lowercase names) and ``payload``. Each task
    scans for the first gzip member in its split that decodes to a WARC record, then reads every
    record that starts in the split. A corrupt or truncated archive fails the read rather than
    silently dropping records.
    """
    archives = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).where(col("length") > 0)
    split_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = archives.select("path", explode(split_offsets).alias("start"))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffer, buffered_bytes = [], 0
        for split in (row for batch in batches for row in batch.to_pylist()):
            fs, file_path = _resolve_filesystem(split["path"])
            with fs.open_input_file(file_path) as file:
                start = split["start"]
                for record in Archive(file, file_path).records(
                    start, start + split_bytes
                ):
                    buffer.append(
                        (split["path"], record.start, record.headers, record.payload)
                    )
                    buffered_bytes += len(record.block)
                    if (
                        buffered_bytes >= SLICE_SIZE
                        or len(buffer) >= _RECORDS_PER_BATCH
                    ):
                        yield list(zip(*buffer))
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield list(zip(*buffer))

    total_bytes = archives.agg(F.sum("length")).first()[0] or 0
    parallelism = spark.sparkContext.defaultParallelism
    num_tasks = max(total_bytes // max(split_bytes, SLICE_SIZE), 2 * parallelism)
    return map_batches(
        splits.repartition(num_tasks, "path", "start"), _RECORD_SCHEMA, read_splits
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return the page ID, record type, payload size and digest of each ``write_pages`` record.

    For responses, the size and digest are computed from the payload. Revisits have no payload, so
    both come from their headers, and ``refers_to`` is the ID of the page that stores the payload.
    """
    headers = col("headers")
    is_revisit = headers["warc-type"] == REVISIT
    size = when(is_revisit, headers["payload-length"].cast("long"))
    digest = when(is_revisit, substring_index(headers["warc-payload-digest"], ":", -1))
    return records.select(
        headers["page-id"].cast("long").alias("page_id"),
        size.otherwise(octet_length("payload")).alias("payload_bytes"),
        digest.otherwise(sha2("payload", 256)).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload`` from the referenced record, or with null if it is missing."""
    materialized = materialize(records)
    headers = col("headers")
    is_revisit = headers["warc-type"].eqNullSafe(REVISIT)
    originals = (
        materialized.where(~is_revisit)
        .select(headers["warc-record-id"].alias("original"), "payload")
        .dropDuplicates(["original"])
    )
    revisits = materialized.where(is_revisit).drop("payload")
    revisits = revisits.withColumn("original", headers["warc-refers-to"])
    resolved = join_salted(revisits, originals, ["original"], "offset", "left").drop(
        "original"
    )
    return materialized.where(~is_revisit).unionByName(resolved)


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``. Duplicates are detected by digest only; payloads are shuffled by page."""
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    eligible_pages = hashed_pages.where(octet_length("payload") >= min_revisit_bytes)
    digests = materialize(eligible_pages.select("page_id", "digest").distinct())
    originals = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), count("page_id").alias("pages"))
        .where(col("pages") > 1)
    )
    revisits = join_salted(digests, originals, ["digest"], "page_id").where(
        "page_id != refers_to"
    )
    return hashed_pages.join(revisits, ["page_id", "digest"], "left")


def _to_warc_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = col("refers_to").isNotNull()
    payload_size = octet_length("payload")
    captured_at_utc = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )
    headers = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": when(col("url") != "", col("url")).otherwise("about:blank"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("refers_to")),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": col("refers_to"),
        "Payload-Length": payload_size,
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_header = format_string(_HTTP_HEADER_TEMPLATE, payload_size).cast("binary")
    return pages.select(
        struct(*(headers[name].cast("string").alias(name) for name in headers)).alias(
            "headers"
        ),
        when(is_revisit, http_header)
        .otherwise(concat(http_header, "payload"))
        .alias("block"),
    )


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic record ID, so revisits and task retries can recompute it."""
    hex_id = md5(concat_ws(":", page_id_col, "digest"))
    return regexp_replace(
        hex_id, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
