import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import make_documents, random_text, with_clashing_columns
from weirflow.llm import warc
from weirflow.llm.gzip_members import GZIP_MAGIC, MemberScanner
from weirflow.llm.jobs import archive_pages
from weirflow.llm.tables import TABLES
from weirflow.llm.warc import read_warc, write_warc
from weirflow.session import BLOCK_ROWS
from weirflow.sources.folders import Folder
from weirflow.workspace import checkpoint


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_gzip_member(block, level=6):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: folded\r\n line\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def read_blocks(archive, split_bytes):
    scanner = MemberScanner(pa.BufferReader(archive), "archive")
    splits = [
        (start, min(start + split_bytes, len(archive)))
        for start in range(0, len(archive), split_bytes)
    ]
    return [
        member.block for start, end in splits for member in scanner.members(start, end)
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 97, 10**6])
def test_reads_each_record_exactly_once_for_any_split_size(split_bytes):
    blocks = [
        b"",
        b"one",
        GZIP_MAGIC * 9,
        gzip.compress(b"WARC/1.0\r\nno record"),
        b"last",
    ]
    assert (
        read_blocks(
            b"".join(make_gzip_member(block, level=0) for block in blocks), split_bytes
        )
        == blocks
    )


@pytest.mark.parametrize("inner_records", [1, 150])
def test_treats_nested_archive_as_payload(inner_records):
    nested_archive = b"".join(
        make_gzip_member(random.Random(seed).randbytes(1500))
        for seed in range(inner_records)
    )
    assert read_blocks(
        make_gzip_member(b"first")
        + make_gzip_member(nested_archive, level=0)
        + make_gzip_member(b"last"),
        50 * inner_records,
    ) == [
        b"first",
        nested_archive,
        b"last",
    ]


@pytest.mark.parametrize("split_bytes", [40, 10**6])
def test_raises_on_corrupt_archive(split_bytes):
    # These archives are intentionally corrupted.
    valid_member = make_gzip_member(b"intact")
    truncated = valid_member[:-5]
    bad_checksum = valid_member[:-6] + b"??????"
    for archive in (
        valid_member + truncated,
        valid_member + b"junk" + valid_member,
        valid_member + bad_checksum + valid_member,
        b"junk" + valid_member,
    ):
        with pytest.raises(ValueError, match="damaged"):
            read_blocks(archive, split_bytes)


def test_edge_case_pages_round_trip(spark, tmp_path, configure):
    configure(BLOCK_ROWS, 16)
    long_text = random_text(1, 400_000)
    # One URL is crafted to attempt header injection.
    pages = [
        (3, "http://a/é", "<p>é</p>"),
        (2, "http://b/\r\nWARC-Type: x", "<p>é</p>"),
        (None, None, "<p>é</p>"),
    ]
    pages += [
        (4, "http://c", None),
        (5, "http://d", ""),
        (6, "http://e", long_text),
    ] + [(7, "u", "\r\n\r\n")] * 2
    pages += [(n, "http://hot", "hot") for n in range(100, 200)]
    folder = Folder(spark, str(tmp_path / "web archive"))
    files_df = write_warc(
        with_clashing_columns(make_documents(spark, pages, TABLES["pages"])),
        folder,
        file_bytes=5000,
    )
    assert (
        sum(row.records for row in files_df.collect()) == len(pages)
        and files_df.count() > 3
    )

    records = read_warc(spark, folder.path, split_bytes=3000).collect()
    records_by_id = {record.record_id: record for record in records}
    restored = []
    for record in records:
        payload = records_by_id[
            record.headers.get("warc-refers-to", record.record_id)
        ].payload
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            digest(payload),
        )
        restored.append((record.headers.get("warc-page-id", "None"), payload.decode()))
    assert sorted(restored) == sorted(
        (str(page_id), html or "") for page_id, _, html in pages
    )
    responses = {
        (int(r.headers["warc-page-id"]), r.target_uri)
        for r in records
        if r.record_type == "response"
    }
    assert responses == {
        (2, "http://b/%0D%0AWARC-Type:%20x"),
        (4, "http://c"),
        (6, "http://e"),
        (7, "u"),
        (100, "http://hot"),
    }
    decompressed = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "web archive").iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(pages)


def test_skips_deduplication_of_small_payloads_and_rejects_existing_output(
    spark, folder
):
    pages_df = make_documents(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        TABLES["pages"],
    )
    write_warc(pages_df, folder, min_revisit_bytes=3)
    record_types = collect_sorted_rows(
        read_warc(spark, folder.path), "payload_bytes", "record_type"
    )
    assert record_types == [
        (2, "response"),
        (2, "response"),
        (3, "response"),
        (3, "revisit"),
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, folder)


def test_write_task_retry_does_not_duplicate_records(spark, folder, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    monkeypatch.setattr(
        warc,
        "checkpoint",
        lambda df: checkpoint(df.mapInArrow(fail_first_attempt, df.schema)),
    )
    write_warc(
        make_documents(spark, [(n, "u", "x" * n) for n in range(50)], TABLES["pages"]),
        folder,
        file_bytes=2000,
    )
    assert collect_sorted_rows(read_warc(spark, folder.path), "payload_bytes") == [
        (n,) for n in range(50)
    ]


def test_empty_input_writes_no_records(spark, folder):
    assert (
        write_warc(make_documents(spark, [], TABLES["pages"]), folder).collect() == []
    )
    assert read_warc(spark, folder.path).collect() == []


def test_job_lists_all_sample_pages(spark, sample_dir):
    expected, first_id_by_payload = [], {}
    for page in (
        pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        payload = (page["html"] or "").encode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        expected.append(
            (
                page["page_id"],
                len(payload),
                digest(payload),
                record_type,
                first_id_by_payload.get(payload),
            )
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
    result_df = archive_pages(spark, sample_dir)
    assert collect_sorted_rows(result_df, *result_df.columns) == expected
