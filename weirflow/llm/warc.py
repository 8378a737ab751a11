"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record.

Tasks open files through ``pyarrow.fs``, so archives can be stored on a shared mount, HDFS, S3, GCS or Azure storage.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirflow.functions.expressions import summarize
from weirflow.llm.batches import SLICE_BYTES, limit_arrow_batches
from weirflow.llm.frames import column, text_or_empty
from weirflow.llm.gzip_members import (
    BLANK_LINE,
    GzipMember,
    MemberScanner,
    parse_headers,
)
from weirflow.operators.joins import salted_join
from weirflow.sources.folders import Folder
from weirflow.workspace import checkpoint

RECORD_SCHEMA = """
    path STRING, offset LONG, record_type STRING, record_id STRING, target_uri STRING, headers MAP<STRING, STRING>,
    http_headers MAP<STRING, STRING>, payload BINARY, payload_bytes LONG, payload_digest STRING
"""

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Custom header fields that link records to their source rows.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

# Characters that need no percent-encoding in a URI, in addition to letters, digits and "-._~".
_URI_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``path`` in splits of ``split_bytes``, returning one row per record.

    Each task scans its split for the gzip magic bytes, decodes what follows to confirm a record boundary, and reads
    the records that start in that split. The result does not depend on the split size.

    Header names are lowercased. ``payload`` is the raw record block without its HTTP headers, and ``payload_bytes``
    and ``payload_digest`` (base32 SHA-1) are computed from it. Revisit records have a null payload and report their
    declared size and digest. Empty files and folders produce no rows, and a corrupt file raises an error.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    splits_df = files_df.where("length > 0").selectExpr(
        "_metadata.file_path AS path",
        "length",
        f"explode(sequence(0, length - 1, {int(split_bytes)})) AS start",
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    read_partition = partial(
        _read_splits, split_bytes=split_bytes, schema=to_arrow_schema(schema)
    )
    return splits_df.repartition(
        _task_count(splits_df.count(), split_bytes, spark)
    ).mapInArrow(read_partition, schema)


def _task_count(num_splits: int, split_bytes: int, spark: SparkSession) -> int:
    """Return the number of tasks: one per split, except that splits under 1 MiB share tasks once every core has one."""
    return max(
        min(
            num_splits,
            max(num_splits * split_bytes >> 20, spark.sparkContext.defaultParallelism),
        ),
        1,
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path. Arrow uses ``s3://`` where Hadoop uses ``s3a://``."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, file_path = _resolve_filesystem(split["path"])
        end = min(split["start"] + split_bytes, split["length"])
        with file_system.open_input_file(file_path) as file:
            for member in MemberScanner(file, split["path"]).members(
                split["start"], end
            ):
                rows.append(_row(split["path"], member))
                buffered_bytes += len(member.block) + member.end - member.offset
                if buffered_bytes >= 4 * SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _row(path: str, member: GzipMember) -> dict:
    headers = member.headers
    http_headers = {}
    payload = member.block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_headers, _, payload = payload.partition(BLANK_LINE)
        http_headers = parse_headers(raw_headers)
    if headers["warc-type"] == "revisit":
        content_length = http_headers.get("content-length", "")
        payload = None
        size = (
            int(content_length)
            if content_length.isdecimal() and len(content_length) < 19
            else None
        )
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size, digest = len(payload), _sha1(payload)
    return {
        "path": path,
        "offset": member.offset,
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def write_warc(
    pages: DataFrame,
    folder: Folder,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Write all pages to WARC files in a new folder and return each file's ``name``, ``records`` and ``bytes``.

    Among pages with identical HTML of at least ``min_revisit_bytes``, the one with the smallest id is written as a
    response and the rest as revisits. Files get their final name only once complete, so task retries are idempotent.

    Null HTML is written as empty and a null URL as ``about:blank``. Null ids sort last. Rows that tie for the
    smallest id are all written as responses. Other columns are not archived.
    """
    if folder.exists():
        raise FileExistsError(
            f"Archives are written to a new folder, but {folder.path} exists."
        )
    folder.create()
    limit_arrow_batches(pages.sparkSession)

    payload = text_or_empty(html_col).cast("binary")
    hashed_df = pages.select(
        column(id_col),
        column(url_col).cast("string"),
        payload,
        F.unhex(F.sha2(payload, 256)),
    )
    hashed_df = hashed_df.toDF("id", "url", "payload", "hash")
    hash_counts_df = summarize(
        hashed_df.where(F.length("payload") >= min_revisit_bytes),
        ["hash"],
        original="min(struct(id IS NULL AS unnamed, id, url))",
        copies="count(*)",
    )
    joined_df = salted_join(
        hashed_df,
        checkpoint(hash_counts_df.where("copies > 1")),
        ["hash"],
        "left",
        row_count="copies",
    )

    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_files,
        uri=folder.uri(),
        date=date,
        file_bytes=file_bytes,
        level=compression_level,
    )
    # Sort so that every task attempt for a partition writes the same files.
    sorted_df = joined_df.sortWithinPartitions("hash", "id", "url")
    return checkpoint(
        sorted_df.mapInArrow(write_partition, "name STRING, records LONG, bytes LONG")
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, file_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _resolve_filesystem(uri)
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    members = (
        zlib.compress(_serialize_record(page, date), level, zlib.MAX_WBITS | 16)
        for page in pages
    )
    for file_index, first_member in enumerate(members):
        file_name = (
            f"part-{TaskContext.get().partitionId():05d}-{file_index:04d}.warc.gz"
        )
        temp_path = f"{folder.rstrip('/')}/_{uuid.uuid4().hex}.open"
        num_records = 0
        size = 0
        with file_system.open_output_stream(temp_path, compression=None) as file:
            for member in chain([first_member], members):
                num_records, size = num_records + 1, size + file.write(member)
                if size >= file_bytes:
                    break
        file_system.move(temp_path, f"{folder.rstrip('/')}/{file_name}")
        yield pa.record_batch(
            {"name": [file_name], "records": [num_records], "bytes": [size]}
        )


def _serialize_record(page: Mapping, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    is_revisit = original is not None and original["id"] != page["id"]
    block = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block += b"" if is_revisit else payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, page["hash"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        PAGE_ID: page["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["hash"]),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["id"],
        }
    return _serialize_headers("WARC/1.1", fields) + block + BLANK_LINE


def _serialize_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def _record_id(page: Mapping, content_hash: bytes) -> str:
    name = f"{page['id']} {page['url']} {content_hash.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: Mapping) -> str:
    """Return the page's URL, percent-encoded to prevent header injection."""
    return quote(page["url"] or "about:blank", _URI_SAFE_CHARACTERS)


def _sha1(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()
