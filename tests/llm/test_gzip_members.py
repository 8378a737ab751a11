"""Tests for the gzip member scanner. The WARC records are synthetic, and most are deliberately corrupted."""

import gzip
import tracemalloc

import pyarrow as pa
import pytest

from weirflow.llm.gzip_members import MAX_HEADER_BYTES, MemberScanner


def make_warc_record(block, length=None, note=b"none"):
    header = b"WARC/1.1\r\nWARC-Type: resource\r\nNote: %b\r\nContent-Length: %b" % (
        note,
        length or b"%d" % len(block),
    )
    return b"%b\r\n\r\n%b\r\n\r\n" % (header, block)


def read_blocks(archive):
    return [
        member.block
        for member in MemberScanner(pa.BufferReader(archive), "made-up").members(
            0, len(archive)
        )
    ]


def test_headers_and_blocks_can_span_multiple_reads():
    payload = b" ".join(b"%d" % number**3 for number in range(30_000))
    blocks = [b"", payload, b"\r\n\r\n", b"x" * (MAX_HEADER_BYTES + 1)]
    assert (
        read_blocks(
            b"".join(
                gzip.compress(make_warc_record(block, note=payload), 1)
                for block in blocks
            )
        )
        == blocks
    )


@pytest.mark.parametrize(
    "length",
    [b"2", b"99", b"-3", b"three", b"9" * 5000],
    ids=lambda length: length[:5].decode(),
)
def test_rejects_invalid_content_length(length):
    with pytest.raises(ValueError, match="damaged"):
        read_blocks(gzip.compress(make_warc_record(b"abc", length)))


@pytest.mark.parametrize(
    ("opening", "filling"),
    [
        (b"", make_warc_record(b"abc")),
        (b"WARC/1.1\r\nNote: ", b"endless "),
        (make_warc_record(b"abc"), b"\r\n"),
    ],
    ids=["compressed in one piece", "endless head", "endless padding"],
)
def test_rejects_oversized_member_in_bounded_memory(opening, filling):
    archive = gzip.compress(
        opening + filling * (6 * MAX_HEADER_BYTES // len(filling)), 1
    )
    tracemalloc.start()
    try:
        with pytest.raises(ValueError, match="damaged"):
            read_blocks(archive)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 3 * MAX_HEADER_BYTES
