"""Helpers for processing Arrow record batches within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def iter_groups(
    table: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[dict, pa.Table]]:
    """Yield each distinct key with its rows, preserving row order within the group."""
    indexed = table.select(keys).append_column("_row", pa.array(np.arange(len(table))))
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    for key, row_indices in zip(groups.select(keys).to_pylist(), groups["_row_list"]):
        yield key, table if len(groups) == 1 else table.take(row_indices.values)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Buffer whole batches and yield them as a table once they reach ``target_bytes`` or the input ends."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer = [*buffer, batch]
        buffered_bytes = buffered_bytes + batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
