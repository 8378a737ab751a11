"""Find the WARC records that start in a byte range of a file compressed with one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

# Deflate stores incompressible data verbatim, in blocks of at most this size. An archive nested in a record's
# payload can therefore expose valid gzip members, but never a contiguous chain of them longer than this.
STORED_BLOCK_BYTES = 65_535
# A header section longer than this is treated as corrupt.
MAX_HEADER_BYTES = 16 << 20

_VERSION_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_FETCH_BYTES, _INFLATE_BYTES = 1 << 20, 1 << 13


@dataclass(frozen=True)
class GzipMember:
    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse WARC or HTTP headers into a dict keyed by lowercase name, skipping the first line and joining repeats."""
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _parse_record_headers(raw_headers: bytes) -> dict[str, str] | None:
    """Parse WARC headers, returning None unless they include a version, a record type and a valid content length."""
    fields = parse_headers(raw_headers)
    is_valid = (
        _VERSION_PATTERN.match(raw_headers)
        and "warc-type" in fields
        and _LENGTH_PATTERN.fullmatch(fields.get("content-length", ""))
    )
    return fields if is_valid else None


class MemberScanner:
    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._fetched, self._fetched_at = b"", 0

    def members(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield the members that start in ``[start, end)``. The last one may extend past the range."""
        offset = self._first_member(start, end) if start else 0
        if offset is None:
            return
        while offset < end and (member := self._decode(offset)):
            yield member
            offset = member.end
        # The next split would silently skip corrupt data at its start, so report it from this one.
        if not self._starts_chain(offset):
            raise ValueError(
                f"{self._name} has a damaged WARC record at or shortly after byte {offset}."
            )

    def _first_member(self, start: int, end: int) -> int | None:
        while start < end:
            magic_index = self._read(start, _INFLATE_BYTES + len(GZIP_MAGIC) - 1).find(
                GZIP_MAGIC
            )
            if 0 <= magic_index < end - start and self._starts_chain(
                start + magic_index
            ):
                return start + magic_index
            start += magic_index + 1 if magic_index >= 0 else _INFLATE_BYTES
        return None

    def _starts_chain(self, offset: int) -> bool:
        """Return whether contiguous members run from ``offset`` to EOF, or far enough to rule out a nested archive."""
        limit = min(offset + STORED_BLOCK_BYTES + 1, self._size)
        while offset < limit and (member := self._decode(offset)):
            offset = member.end
        return offset >= limit

    def _decode(self, offset: int) -> GzipMember | None:
        """Decode the member at ``offset``, returning None unless it has a valid checksum and exactly one WARC record.

        Headers are validated as soon as they are complete, and decompression stops once the member exceeds its
        declared length. A file compressed as a single member is therefore rejected without being loaded into memory.
        """
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        record = bytearray()
        position = offset
        headers, block_start, block_end = None, 0, 0
        while not decompressor.eof:
            compressed = self._read(position, _INFLATE_BYTES)
            position += len(compressed)
            try:
                record += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(record[:5]):
                return None
            if not headers and (header_length := record.find(BLANK_LINE)) >= 0:
                if not (headers := _parse_record_headers(record[:header_length])):
                    return None
                block_start = header_length + len(BLANK_LINE)
                block_end = block_start + int(headers["content-length"])
            if len(record) > block_end + MAX_HEADER_BYTES or (
                headers and record[block_end:].strip()
            ):
                return None
        if not headers or len(record) < block_end:
            return None
        return GzipMember(
            offset,
            position - len(decompressor.unused_data),
            headers,
            bytes(memoryview(record)[block_start:block_end]),
        )

    def _read(self, offset: int, count: int) -> bytes:
        count = min(count, self._size - offset)
        if (
            not self._fetched_at
            <= offset
            <= self._fetched_at + len(self._fetched) - count
        ):
            self._fetched, self._fetched_at = (
                self._file.read_at(_FETCH_BYTES, offset),
                offset,
            )
        return self._fetched[
            offset - self._fetched_at : offset - self._fetched_at + count
        ]
