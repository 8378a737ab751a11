"""Connector for historian exports in Feather format, which has no native Spark reader.

An export holds any number of files under ``<tag>/<date>/``, with the tag percent-encoded and the date in UTC. Only
partitions for the requested tags and days are listed. Their files are grouped into tasks by size and read in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem

from weirflow.sources.connectors import (
    TIMESTAMP_RESOLUTION,
    PointConnector,
    register_connector_source,
)
from weirflow.sources.folders import Folder
from weirflow.sources.requests import Source

TASK_BYTES = 64 * 1024 * 1024

_POINT_SCHEMA = pa.schema(
    [
        ("seq", pa.int64()),
        ("plant_id", pa.int64()),
        ("tag", pa.string()),
        ("ts", pa.timestamp("us", "UTC")),
        ("reading", pa.float64()),
        ("status", pa.string()),
    ]
)


def day_partition_path(root: str, tag: str, day: date) -> str:
    """Return the partition directory for a tag and day. Dots in the tag are also encoded to prevent path traversal."""
    return f"{root}/{quote(tag, safe='').replace('.', '%2E')}/{day}"


class FeatherExport(PointConnector):
    """Data source for the Feather export at the ``uri`` option. Each task reads about ``task_bytes`` of files.

    Columns are matched by name, and extra columns are ignored. Naive timestamps are treated as UTC, and timestamps are
    truncated to microseconds. Files without a ``.feather`` extension are skipped, and a corrupt file raises an error.
    """

    def pieces(
        self, tag: str, start: datetime, end: datetime
    ) -> Iterator[tuple[str, ...]]:
        paths, total_bytes = [], 0
        for file in self._files(tag, start, end):
            if paths and total_bytes + file.size > int(
                self.options.get("task_bytes", TASK_BYTES)
            ):
                yield tuple(paths)
                paths, total_bytes = [], 0
            paths.append(file.path)
            total_bytes += file.size
        if paths:
            yield tuple(paths)

    def fetch(
        self, tag: str, start: datetime, end: datetime, *paths: str
    ) -> Iterator[pa.RecordBatch]:
        file_system, _ = FileSystem.from_uri(self.options["uri"])
        predicate = (
            (pc.field("tag") == tag)
            & (pc.field("ts") >= start)
            & (pc.field("ts") < end)
        )
        for path in paths:
            with file_system.open_input_file(path) as file:
                reader = pa.ipc.open_file(file)
                for batch_index in range(reader.num_record_batches):
                    points = (
                        pa.table(reader.get_batch(batch_index))
                        .select(_POINT_SCHEMA.names)
                        .cast(_POINT_SCHEMA, safe=False)
                    )
                    yield from points.filter(predicate).to_batches()

    def _files(self, tag: str, start: datetime, end: datetime) -> Iterator[FileInfo]:
        file_system, root = FileSystem.from_uri(self.options["uri"])
        for day in map(
            date.fromordinal,
            range(start.toordinal(), (end - TIMESTAMP_RESOLUTION).toordinal() + 1),
        ):
            entries = file_system.get_file_info(
                FileSelector(day_partition_path(root, tag, day), allow_not_found=True)
            )
            yield from sorted(
                (file for file in entries if file.extension == "feather"),
                key=lambda file: file.path,
            )


def feather_source(folder: Folder, task_bytes: int = TASK_BYTES) -> Source:
    """Create a ``SourceRegistry`` source for an export. Like the historian, it returns gap-filled time buckets."""
    if not folder.exists():
        raise FileNotFoundError(f"No export in {folder.path}")
    return register_connector_source(
        folder.spark, FeatherExport, uri=folder.uri(), task_bytes=task_bytes
    )
