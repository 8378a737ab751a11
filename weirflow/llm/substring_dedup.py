"""Exact substring deduplication: remove passages that occur earlier in the corpus.

Texts are parsed by recompression, and Spark matches the symbols across the corpus in two passes:

1. Candidate generation hashes each window's anchor symbol together with the surrounding words. Adjacent windows tend
   to share an anchor and identical windows always do, so the few recurring hashes cover every possible duplicate.
2. Verification compares only the windows with a recurring anchor, using their full canonical decompositions.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirflow.llm.batches import distinct, concat_ranges, struct_array, text_udf
from weirflow.llm.frames import column, unused_column_name, stable_id, text_or_empty
from weirflow.llm.occurrences import (
    buckets_for,
    build_occurrences,
    find_duplicate_positions,
)
from weirflow.llm.recompression import find_anchor_positions, compute_window_signatures
from weirflow.llm.text import Words, sequence_hashes

# Each entry in ``places`` is a bit-packed range of windows. From high bits to low, it holds the text variant within
# the id, the word offset of the first window, and the number of additional windows.
_START_BITS, _MORE_BITS = 31, 12

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64())])
_RESULT_SCHEMA = "text STRING, n_words LONG, n_removed LONG, removed_spans ARRAY<STRUCT<start: LONG, length: LONG>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the input.

    Earlier means in a document with a smaller id, or at a lower offset in the same text. Each row is returned with its
    deduplicated text, ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (in words, zero-based).
    Whitespace is preserved, except between removed words. Windows are compared by 128-bit hashes.

    Null texts and texts shorter than the window are unchanged. Rows with a null id are ordered last. Rows with the
    same id and text are treated as one document and get the same result; different texts that share an id are
    sorted in binary order.
    """
    if not 1 <= window <= 1 << _MORE_BITS:
        raise ValueError(
            f"The window must hold 1 to {1 << _MORE_BITS} words, not {window}."
        )
    key_col, variant_col, places_col, result_col = (
        unused_column_name(docs, name) for name in ("key", "variant", "places", "cut")
    )
    keyed = docs.withColumn(key_col, stable_id(id_col, text_col))
    keyed = keyed.withColumn(
        variant_col,
        F.dense_rank().over(Window.partitionBy(key_col).orderBy(column(text_col))),
    )
    # Keeping the id lets Spark reuse one shuffle for both passes and the removal step, if there are no other columns.
    texts = keyed.select(
        key_col, variant_col, text_or_empty(text_col), column(id_col)
    ).toDF("doc", "variant", "text", "id")

    n_buckets = buckets_for(texts)
    candidates = find_duplicate_positions(
        texts,
        partial(_find_anchor_occurrences, window=window),
        n_buckets,
        with_first=True,
    )
    candidate_texts = texts.join(candidates.hint("merge"), "doc")
    duplicates = find_duplicate_positions(
        candidate_texts, partial(_spellings, window=window), n_buckets, with_first=False
    )

    marked = keyed.join(
        duplicates.toDF(key_col, places_col).hint("merge"), key_col, "left"
    )
    marked = marked.withColumn(
        result_col,
        text_udf(partial(_remove_windows, window=window), _RESULT_SCHEMA)(
            text_or_empty(text_col), variant_col, places_col
        ),
    )
    output_columns = {
        name: F.col(result_col)[name]
        for name in ("n_words", "n_removed", "removed_spans")
    }
    output_columns[text_col] = F.coalesce(F.col(result_col)["text"], column(text_col))
    return marked.withColumns(output_columns).drop(
        key_col, variant_col, places_col, result_col
    )


def _find_anchor_occurrences(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Return one occurrence per anchor, hashed over half a window so that common phrases do not become candidates."""
    words = Words.of(batch["text"])
    hashes = words.hashes()
    starts = concat_ranges(words.offsets[:-1], np.maximum(words.counts - window + 1, 0))
    context_size = (window + 1) // 2
    anchors = np.clip(
        find_anchor_positions(hashes, starts, window) - context_size // 2,
        starts,
        starts + window - context_size,
    )

    first_start = np.full(len(hashes), len(hashes))
    last_start = np.full(len(hashes), -1)
    np.minimum.at(first_start, anchors, starts)
    np.maximum.at(last_start, anchors, starts)
    anchors = np.flatnonzero(last_start >= 0)
    doc_ids, places = _locate_windows(batch, words, first_start[anchors])
    return build_occurrences(
        doc_ids,
        places + (last_start - first_start)[anchors],
        sequence_hashes(hashes, anchors, context_size),
    )


def _spellings(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Return one occurrence per candidate window, keyed by its 128-bit signature."""
    words = Words.of(batch["text"])
    starts = _window_starts(words, batch["variant"], batch["places"])
    return build_occurrences(
        *_locate_windows(batch, words, starts),
        *compute_window_signatures(words.hashes(), starts, window),
    )


def _locate_windows(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert window start offsets within a batch to document ids and bit-packed positions."""
    rows = np.repeat(np.arange(len(batch)), words.counts)[starts]
    variants = batch["variant"].to_numpy().astype(np.int64)[rows]
    return (
        batch["doc"].to_numpy()[rows],
        (variants << _START_BITS | starts - words.offsets[rows]) << _MORE_BITS,
    )


def _window_starts(
    words: Words, variants: pa.Array, places: pa.ListArray
) -> np.ndarray:
    """Unpack each row's ``places`` into sorted window start offsets within the batch."""
    rows = np.repeat(
        np.arange(len(places)), pc.list_value_length(places).fill_null(0).to_numpy()
    )
    packed_start, n_additional = np.divmod(places.flatten().to_numpy(), 1 << _MORE_BITS)
    variant, start = np.divmod(packed_start, 1 << _START_BITS)
    matches_variant = variant == variants.to_numpy()[rows]
    return distinct(
        concat_ranges(
            words.offsets[rows[matches_variant]] + start[matches_variant],
            n_additional[matches_variant] + 1,
        )
    )


def _remove_windows(
    texts: pa.Array, variants: pa.Array, places: pa.ListArray, window: int
) -> pa.StructArray:
    """Remove the windows at ``places`` from each text. The result's ``text`` is null if nothing was removed."""
    words = Words.of(texts)
    starts = _window_starts(words, variants, places)
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    is_span_start = (np.diff(starts, prepend=0) > window) | (
        np.diff(rows, prepend=-1) > 0
    )
    span_starts = starts[is_span_start]
    span_stops = starts[np.roll(is_span_start, -1)] + window

    spans = [[] for _ in range(len(texts))]
    retained_parts = [[] for _ in range(len(texts))]
    read_offsets = words.byte_offsets[:-1].copy()
    for row, first, stop in zip(
        rows[is_span_start].tolist(),
        span_starts.tolist(),
        span_stops.tolist(),
        strict=True,
    ):
        spans[row].append((first - words.offsets[row], stop - first))
        retained_parts[row].append(words.data[read_offsets[row] : words.begins[first]])
        read_offsets[row] = words.ends[stop - 1]
    deduplicated_texts = [
        b"".join([*parts, words.data[start : stop - 1]]) if parts else None
        for parts, start, stop in zip(
            retained_parts, read_offsets, words.byte_offsets[1:], strict=True
        )
    ]
    return struct_array(
        text=pa.array(deduplicated_texts, pa.string()),
        n_words=words.counts,
        n_removed=np.bincount(
            rows[is_span_start], span_stops - span_starts, len(texts)
        ).astype(np.int64),
        removed_spans=pa.array(spans, pa.list_(_SPAN_TYPE)),
    )
