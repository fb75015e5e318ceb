import gzip
import random
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest

from reelmart.definitions import load_definition
from reelmart.llm import warc
from reelmart.llm.queries import archived_pages
from reelmart.llm.warc_format import Archive, encode_gzip_member
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import assert_same_rows, sample_dir, values

NOON = datetime(2020, 5, 17, 12)
PAGES_SCHEMA = "page_id long, url string, html string, digest string"


def make_edge_case_pages() -> list[tuple]:
    payloads = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        "a\r\n\r\nWARC/1.1\r\n" * 9,
        prose(400_000, 1),
    ]
    urls = [None, "", "https://example.org/é\r\nWARC-Type: forged"]
    rows = [
        (2**40 - n, urls[n % 3], html, "own") for n, html in enumerate(payloads * 2)
    ]
    return [*rows, rows[9], rows[-3], (None, None, "é" * 50, None)]


def test_only_large_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path
):
    large, small = "é" * 50, "x" * 99
    html_by_id = {
        7: large,
        3: large,
        5: large,
        1: small,
        2: small,
        4: None,
        6: "",
        8: f"{large}!",
    }
    pages_df = spark.createDataFrame(
        [(page_id, None, html, None) for page_id, html in html_by_id.items()],
        PAGES_SCHEMA,
    )

    warc.write_pages(pages_df, f"{tmp_path}/archives", NOON)

    metadata_df = warc.describe_pages(warc.read_records(spark, f"{tmp_path}/archives"))
    assert values(
        metadata_df, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == [
        (1, 99, "response", None),
        (2, 99, "response", None),
        (3, 100, "response", None),
        (4, 0, "response", None),
        (5, 100, "revisit", 3),
        (6, 0, "response", None),
        (7, 100, "revisit", 3),
        (8, 101, "response", None),
    ]


def read_in_ranges(content: bytes, width: int) -> list[bytes]:
    return [
        record.block
        for start in range(0, len(content), width)
        for record in Archive(pa.BufferReader(content), "test").records(
            start, start + width
        )
    ]


def build_archive(blocks, level: int = 6) -> bytes:
    return b"".join(
        encode_gzip_member({"WARC-Type": "resource"}, block, level) for block in blocks
    )


@pytest.mark.parametrize("width", [1, 2, 7, 100, 10**6])
def test_each_record_is_read_by_exactly_one_byte_range(width):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 20,
        gzip.compress(b"no record"),
        b"\r\n\r\n",
        b"last",
    ]

    assert read_in_ranges(build_archive(blocks, level=0), width) == blocks


@pytest.mark.parametrize("width", [4001, 50_000])
def test_archive_nested_in_payload_is_not_parsed_as_records(width):
    rng = random.Random(1)
    nested = build_archive(rng.randbytes(9000) for _ in range(20))
    blocks = [b"first", nested, nested[:30_000], b"last"]

    assert read_in_ranges(build_archive(blocks, level=0), width) == blocks


@pytest.mark.parametrize("place", [0, 29_000, 31_000, 150_000, -3])
def test_corrupt_record_raises_error(place):
    rng = random.Random(1)
    content = bytearray(build_archive(rng.randbytes(5000) for _ in range(60)))
    content[place] ^= 0xFF

    with pytest.raises(ValueError, match="damaged record"):
        read_in_ranges(bytes(content), 30_000)


def test_pages_round_trip(spark, tmp_path):
    rows = make_edge_case_pages()
    archive_dir = tmp_path / "a crawl"
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2)

    assert warc.write_pages(pages_df, str(archive_dir), NOON) == len(rows)
    records = warc.resolve_revisits(
        warc.read_records(spark, str(archive_dir), 40_000)
    ).collect()

    actual = sorted(
        (row.headers.get("page-id", "None"), bytes(row.payload)) for row in records
    )
    assert actual == sorted((str(row[0]), (row[2] or "").encode()) for row in rows)
    assert {row.headers["warc-type"] for row in records} == {"response", "revisit"}
    assert {row.headers["warc-date"] for row in records} == {"2020-05-17T12:00:00Z"}
    for path in archive_dir.iterdir():
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1")
    with pytest.raises(FileExistsError):
        warc.write_pages(pages_df, str(archive_dir), NOON)


@pytest.mark.parametrize("kind", ["odd", "empty", "sample"])
def test_records_match_sql_definition(spark, tmp_path, kind):
    source_dir = sample_dir("sf0.01")
    file_pattern = "pages.parquet"
    if kind != "sample":
        source_dir = str(tmp_path)
        file_pattern = "pages.parquet/*.parquet"
        pages_df = spark.createDataFrame(
            make_edge_case_pages() if kind == "odd" else [], PAGES_SCHEMA
        )
        pages_df.coalesce(2).write.parquet(f"{source_dir}/pages.parquet")
    connection = duckdb.connect()
    connection.read_parquet(f"{source_dir}/{file_pattern}").create_view("pages")

    records_df = archived_pages(spark, source_dir)
    compared = assert_same_rows(
        records_df, connection, load_definition("archived_pages")
    )

    assert bool(compared) == (kind != "empty")
