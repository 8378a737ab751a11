"""Sum counts by key when most keys are rare and there are more keys than words in the corpus.

Shuffling one row per key would move several times the size of the corpus. Instead, counts are hash-partitioned into
buckets and shuffled as compressed blocks. Each task has a bounded fan-out, so a large number of buckets takes several
shuffle hops. Each hop determines one digit of the bucket id and aggregates the counts it receives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from weirflow.llm.batches import mix64, lengths_to_offsets, concat_ranges

BLOCK_SCHEMA = "bucket LONG, n_keys LONG, n_bytes LONG, numbers BINARY, keys BINARY"

_MAX_FAN_OUT = 1_024
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class Routing:
    fan_out: int
    hops: int

    @classmethod
    def to(cls, num_buckets: int, most_fan_out: int = _MAX_FAN_OUT) -> Routing:
        """Return the routing with the fewest hops that covers at least ``num_buckets`` buckets."""
        hops = 1
        while most_fan_out**hops < num_buckets:
            hops += 1
        return cls(math.ceil(max(num_buckets, 1) ** (1 / hops)), hops)

    def blocks(
        self, key_counts: pa.Table, bucket: int, hop: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Partition a ``key``/``count`` table into blocks for one hop. The first hop may start from any bucket."""
        keys = key_counts["key"].combine_chunks()
        stride = self.fan_out**hop
        digits = (
            _hash_keys(keys) // np.uint64(stride) % np.uint64(self.fan_out)
        ).astype(np.uint16)
        order = digits.argsort(kind="stable")
        bounds = lengths_to_offsets(np.bincount(digits))
        (offsets, data), counts = (
            _key_buffers(keys.take(order)),
            key_counts["count"].to_numpy()[order],
        )
        base_bucket = (
            bucket % self.fan_out**self.hops - bucket // stride % self.fan_out * stride
        )
        rows = [
            {
                "bucket": base_bucket + digit * stride,
                "n_keys": end - start,
                "n_bytes": offsets[end] - offsets[start],
                "numbers": _compress_numbers(
                    np.concatenate(
                        [np.diff(offsets[start : end + 1]), counts[start:end]]
                    )
                ),
                "keys": _compress_numbers(data[offsets[start] : offsets[end]]),
            }
            for digit, (start, end) in enumerate(zip(bounds, bounds[1:]))
            if end > start
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    def totals(self, blocks_df: DataFrame, min_count: int) -> DataFrame:
        """Aggregate first-hop blocks into a total ``count`` per ``key``, keeping totals of at least ``min_count``."""
        num_tasks = min(self.fan_out**self.hops, _MAX_TASKS)
        for hop in range(1, self.hops + 1):

            def aggregate_bucket(
                bucket_blocks: pa.Table, *, hop: int = hop
            ) -> pa.Table:
                key_counts = _sum_counts_by_key(bucket_blocks)
                if hop == self.hops:
                    return key_counts.filter(pc.field("count") >= min_count)
                return pa.Table.from_batches(
                    self.blocks(key_counts, bucket_blocks["bucket"][0].as_py(), hop)
                )

            partitioned_df = blocks_df.selectExpr(
                "*", f"int(bucket % {num_tasks}) AS task"
            ).repartitionById(num_tasks, "task")
            schema = "key BINARY, count LONG" if hop == self.hops else BLOCK_SCHEMA
            blocks_df = partitioned_df.groupBy("task", "bucket").applyInArrow(
                aggregate_bucket, schema
            )
        return blocks_df


def _key_buffers(keys: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = keys.buffers()
    starts = np.frombuffer(offsets, np.int32, len(keys) + 1, 4 * keys.offset)
    return starts.astype(np.int64), np.frombuffer(data, np.uint8)


def _hash_keys(keys: pa.BinaryArray) -> np.ndarray:
    """Hash each key, reading eight bytes at a time."""
    offsets, data = _key_buffers(keys)
    word_counts = (np.diff(offsets) + 7) // 8
    word_indices = concat_ranges(np.zeros_like(word_counts), word_counts)
    starts = offsets[:-1].repeat(word_counts) + 8 * word_indices
    unused_bits = 8 * np.maximum(
        starts + 8 - offsets[1:].repeat(word_counts), 0
    ).astype(np.uint64)
    sliding_words = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    word_hashes = mix64(
        mix64(sliding_words[starts] << unused_bits) + word_indices.astype(np.uint64)
    )
    return mix64(
        np.diff(
            np.append(np.uint64(0), word_hashes.cumsum())[
                lengths_to_offsets(word_counts)
            ]
        )
    )


def _compress_numbers(values: np.ndarray) -> bytes:
    """Byte-shuffle values, low bytes first, and compress with zstd. This groups the mostly zero high bytes."""
    return pa.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _sum_counts_by_key(blocks: pa.Table) -> pa.Table:
    keys, counts = [], []
    for block in blocks.to_pylist():
        byte_planes = np.frombuffer(
            pa.decompress(block["numbers"], 16 * block["n_keys"], "zstd"), np.uint8
        )
        lengths, block_counts = (
            byte_planes.reshape(8, -1).T.copy().view(np.int64).reshape(2, -1)
        )
        offsets = lengths_to_offsets(lengths).astype(np.int32)
        data = pa.decompress(block["keys"], block["n_bytes"], "zstd")
        keys.append(
            pa.Array.from_buffers(
                pa.binary(), len(lengths), [None, pa.py_buffer(offsets), data]
            )
        )
        counts.append(block_counts)
    dict_encoded = pa.concat_arrays(keys).dictionary_encode()
    totals = np.zeros(len(dict_encoded.dictionary), np.int64)
    np.add.at(totals, dict_encoded.indices.to_numpy(), np.concatenate(counts))
    return pa.table({"key": dict_encoded.dictionary, "count": totals})
