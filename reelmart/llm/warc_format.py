"""Encode WARC 1.1 records as gzip members, and read them starting from any file offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
# Deflate stores incompressible data verbatim, in blocks of at most this size.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES, _INFLATE_BYTES = 1 << 20, 1 << 14


class Record(NamedTuple):
    """A WARC record and the byte range of its gzip member. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_gzip_member(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a gzip member, percent-encoding control characters in header values."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = (
        f"{name}: {_CONTROL_CHAR_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value)}"
        for name, value in fields.items()
    )
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_FORMAT)
    return (
        compressor.compress(header + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


class Archive:
    """Random-access reader for a WARC file with one record per gzip member."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield every record that starts in the byte range ``[start, end)``, read in full.

        The next split skips anything that is not a valid record sequence, so this split also
        validates the sequence that the next one starts with. This ensures that corruption anywhere
        in the file raises an error in some split.
        """
        end = min(end, self._size)
        position = self._first_record(start, end) if start else 0
        if position is None:
            return
        while position < end and (record := self._record_at(position)):
            yield record
            position = record.end
        if not self._begins_run(position):
            raise ValueError(
                f"{self._name} has a damaged record at or soon after byte {position}"
            )

    def _first_record(self, start: int, end: int) -> int | None:
        for window_start in range(start, end, _READ_BYTES):
            window_size = min(_READ_BYTES, end - window_start) + len(_GZIP_MAGIC) - 1
            for match in re.finditer(
                _GZIP_MAGIC, self._read(window_start, window_size)
            ):
                if self._begins_run(window_start + match.start()):
                    return window_start + match.start()
        return None

    def _begins_run(self, start: int) -> bool:
        """Check for contiguous valid records from ``start`` to EOF or past the stored block limit.

        An archive nested in a payload can also look like valid gzip members, but never for more
        than the length of one deflate stored block.
        """
        position = start
        while position < self._size and position - start <= _MAX_STORED_BLOCK_BYTES:
            if not (record := self._record_at(position)):
                return False
            position = record.end
        return True

    def _record_at(self, start: int) -> Record | None:
        """Parse the record at ``start``; return None on bad gzip data, checksum or WARC headers."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        position = start
        while not decompressor.eof:
            compressed = self._read(position, _INFLATE_BYTES)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION.startswith(content[: len(_VERSION)]):
                return None
        raw_header, _, body = bytes(content).partition(_BLANK_LINE)
        lines = _HEADER_FOLD_PATTERN.sub(
            " ", raw_header.decode(errors="replace")
        ).split("\r\n")[1:]
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        block = body.removesuffix(_BLANK_LINE)
        if headers.get("content-length") != str(len(block)):
            return None
        return Record(start, position - len(decompressor.unused_data), headers, block)

    def _read(self, position: int, num_bytes: int) -> bytes:
        num_bytes = min(num_bytes, self._size - position)
        offset = position - self._buffer_start
        if offset < 0 or offset + num_bytes > len(self._buffer):
            self._buffer = self._file.read_at(max(num_bytes, _READ_BYTES), position)
            self._buffer_start, offset = position, 0
        return self._buffer[offset : offset + num_bytes]
