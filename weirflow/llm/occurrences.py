"""Find the hashes that occur more than once in a large corpus.

There is a hash for every few words, so one Spark row per hash would cost more than the texts themselves. Occurrences
are instead shuffled in binary blocks: first bucketed by hash, and then by document.

Map-side pre-aggregation keeps frequent hashes from causing skew. Each task ranks its own occurrences and sends only
the earliest one to the hash's bucket; the rest are already known to be duplicates.

Each task writes to a bounded number of destinations, so blocks stay large regardless of the bucket count. When there
are more buckets than that, each destination covers a range of buckets, and relay stages split the blocks further.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from weirflow.llm.batches import (
    limit_arrow_batches,
    list_array,
    mix64,
    run_starts,
    slice_batches,
)

# A hash of up to 128 bits (``name`` and ``check``), its location, and its rank among occurrences of the same hash.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("name", "<u8"),
        ("check", "<u8"),
        ("doc", "<i8"),
        ("place", "<i8"),
        ("rank", "u1"),
    ]
)
ALONE, FIRST, LATER = range(3)

# The number of occurrences that a task buffers before flushing, and the bytes of input text per bucket.
MAX_BUFFERED_OCCURRENCES = 1 << 19
BUCKET_TEXT_BYTES = 4 << 20
# Maximum destinations per task. This covers 32 GiB of text without a relay stage, and 256 TiB with one.
FAN_OUT = 1 << 13

_BLOCK_SCHEMA = "bucket LONG, block BINARY"


def build_occurrences(
    doc_ids: np.ndarray,
    places: np.ndarray,
    hashes: np.ndarray,
    check_hashes: np.ndarray | int = 0,
) -> np.ndarray:
    occurrences = np.zeros(len(hashes), OCCURRENCE_DTYPE)
    (
        occurrences["name"],
        occurrences["check"],
        occurrences["doc"],
        occurrences["place"],
    ) = (hashes, check_hashes, doc_ids, places)
    return occurrences


def buckets_for(texts: DataFrame) -> int:
    """Choose a bucket count that keeps each bucket small, based on the total size of the ``text`` column."""
    (total_bytes,) = texts.select(F.sum(F.octet_length("text"))).first()
    return max(
        (total_bytes or 0) // BUCKET_TEXT_BYTES + 1,
        4 * texts.sparkSession.sparkContext.defaultParallelism,
    )


def find_duplicate_positions(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], np.ndarray],
    buckets: int,
    with_first: bool,
) -> DataFrame:
    """Return, per ``doc``, the positions (``places``) whose hash occurs earlier, or anywhere else if ``with_first``.

    ``extract_occurrences`` returns the occurrences in a slice of ``texts``, as built by ``build_occurrences``.
    Occurrences are ordered by document and then by position.
    """
    limit_arrow_batches(texts.sparkSession)
    hash_router, document_router = (
        _BucketRouter(key, buckets, buckets, FAN_OUT)
        for key in (_hash_partition_key, _document_partition_key)
    )

    def partition_by_hash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for occurrences in map(
            _rank_occurrences,
            _buffer_occurrences(map(extract_occurrences, slice_batches(batches))),
        ):
            is_duplicate = occurrences["rank"] == LATER
            occurrences["name"][is_duplicate] = occurrences["check"][is_duplicate] = 0
            yield from hash_router.send(
                occurrences, TaskContext.get().partitionId()
            ).to_batches()

    def find_bucket_duplicates(blocks: pa.Table) -> pa.Table:
        occurrences = _rank_occurrences(_deserialize_blocks(blocks))
        occurrences = occurrences[
            occurrences["rank"] >= (FIRST if with_first else LATER)
        ]
        occurrences["name"] = occurrences["check"] = occurrences["rank"] = 0
        return document_router.send(occurrences, blocks["bucket"][0].as_py())

    duplicates = hash_router.deliver(
        texts.mapInArrow(partition_by_hash, _BLOCK_SCHEMA)
    ).applyInArrow(find_bucket_duplicates, _BLOCK_SCHEMA)
    return document_router.deliver(duplicates).applyInArrow(
        _group_positions_by_document, "doc LONG, places ARRAY<LONG>"
    )


def _document_partition_key(found: np.ndarray) -> np.ndarray:
    return mix64(found["doc"].view(np.uint64))


def _hash_partition_key(found: np.ndarray) -> np.ndarray:
    """Partition by hash. Known duplicates need no further comparison, so they are partitioned by document instead."""
    return np.where(
        found["rank"] == LATER, _document_partition_key(found), found["name"]
    )


@dataclass(frozen=True)
class _BucketRouter:
    """Routes occurrences to buckets by key. Each sender's occurrences must fall within ``span`` adjacent buckets."""

    key: Callable[[np.ndarray], np.ndarray]
    buckets: int
    span: int
    fan_out: int

    @property
    def _stride(self) -> int:
        return math.ceil(self.span / self.fan_out)

    def send(self, found: np.ndarray, sender_id: int) -> pa.Table:
        """Serialize occurrences into one block per destination.

        A bucket range has one relay per bucket and senders are assigned to them round-robin, so each relay receives
        about one bucket's worth of data.
        """
        target_buckets = self.key(found) % self.buckets
        return _serialize_blocks(
            found,
            target_buckets - target_buckets % self._stride + sender_id % self._stride,
        )

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Group the blocks from ``send`` by their final bucket, adding relay stages as needed."""
        if self._stride == 1:
            return blocks.groupBy("bucket")
        next_router = replace(self, span=self._stride)

        def relay(bucket_blocks: pa.Table) -> pa.Table:
            return next_router.send(
                _deserialize_blocks(bucket_blocks), bucket_blocks["bucket"][0].as_py()
            )

        return next_router.deliver(
            blocks.groupBy("bucket").applyInArrow(relay, _BLOCK_SCHEMA)
        )


def _buffer_occurrences(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(map(len, buffer)) >= MAX_BUFFERED_OCCURRENCES:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _rank_occurrences(found: np.ndarray) -> np.ndarray:
    """Rank occurrences as ``FIRST`` or ``LATER`` for every hash that appears at more than one location.

    A first occurrence that is listed several times because of duplicate input rows is deduplicated.
    """
    order = np.flatnonzero(found["rank"] != LATER)
    order = order[np.argsort(found["name"][order])]
    is_run_start = run_starts(found["name"][order])
    order = order[~(is_run_start & np.roll(is_run_start, -1))]
    order = order[
        np.lexsort([found[field][order] for field in ("place", "doc", "check", "name")])
    ]

    hashes, check_hashes, doc_ids, positions = (
        found[field][order] for field in ("name", "check", "doc", "place")
    )
    is_run_start = run_starts(hashes) | run_starts(check_hashes)
    first_indices = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
    is_later = (doc_ids != doc_ids[first_indices]) | (
        positions != positions[first_indices]
    )
    found["rank"][order[first_indices[is_later]]] = FIRST
    found["rank"][order[is_later]] = LATER
    return np.delete(found, order[~is_later & ~is_run_start])


def _serialize_blocks(found: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Serialize one block per bucket. Bytes are transposed (all first bytes, then all second) to compress better."""
    order = np.argsort(buckets, kind="stable")
    record_bytes = found.view(np.uint8).reshape(-1, OCCURRENCE_DTYPE.itemsize)
    bucket_starts = np.flatnonzero(run_starts(buckets[order]))
    blocks = [
        record_bytes[order[start:stop]].T.tobytes()
        for start, stop in pairwise([*bucket_starts, len(order)])
    ]
    return pa.table(
        {
            "bucket": buckets[order[bucket_starts]].view(np.int64),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _deserialize_blocks(blocks: pa.Table) -> np.ndarray:
    byte_planes = [
        np.frombuffer(block, np.uint8).reshape(OCCURRENCE_DTYPE.itemsize, -1)
        for block in blocks["block"].to_pylist()
    ]
    return np.concatenate(byte_planes, axis=1).T.flatten().view(OCCURRENCE_DTYPE)


def _group_positions_by_document(blocks: pa.Table) -> pa.Table:
    occurrences = _deserialize_blocks(blocks)
    order = np.lexsort([occurrences["place"], occurrences["doc"]])
    doc_ids, counts = np.unique(occurrences["doc"], return_counts=True)
    return pa.table(
        {"doc": doc_ids, "places": list_array(occurrences["place"][order], counts)}
    )
