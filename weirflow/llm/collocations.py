"""Collocation mining: find phrases whose words occur together far more often than separately.

Each text shard gets an FM-index over its word ids, which enumerates the shard's n-grams and their counts. Spark then
sums the counts across shards. Nothing is pruned before aggregation, so a phrase seen once in each of ten shards is found.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirflow.functions.expressions import derive, summarize
from weirflow.llm.batches import (
    limit_arrow_batches,
    lengths_to_offsets,
    run_starts,
    slice_batches,
)
from weirflow.llm.fm_index import SEPARATOR_ID, FmIndex
from weirflow.llm.frames import column, text_or_empty
from weirflow.llm.tallies import BLOCK_SCHEMA, Routing
from weirflow.operators.joins import salted_join
from weirflow.workspace import materialize_to_parquet

UNKNOWN_LANGUAGE = "und"

# Phrases never cross a segment delimiter. Spaces and tabs only separate words.
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IS_WORD_BYTE = ~(_IS_SEGMENT_DELIMITER | np.isin(np.arange(256), list(b" \t")))

# Bytes of input text per index shard and per aggregation bucket.
SHARD_BYTES = 4 << 20
_BUCKET_BYTES = 8 << 20

# Select the top phrases within this many hash buckets first, so no single task sorts an entire language.
_RANKING_GROUPS = 256


def count_phrases(
    docs: DataFrame,
    *,
    max_words: int = 3,
    min_count: int = 10,
    text_col: str = "text",
    lang_col: str = "lang",
    shard_bytes: int = SHARD_BYTES,
    routing: Routing | None = None,
) -> DataFrame:
    """Return the ``count`` per ``lang`` of each ``phrase`` of up to ``max_words`` seen at least ``min_count`` times.

    Text is lowercased (ASCII only), split into segments at punctuation and line breaks, then into words at spaces and
    tabs. A phrase is ``n_words`` consecutive words from one segment, joined by spaces, and its occurrences may overlap.
    The empty phrase holds the total word count. Null text is treated as empty and a null language as ``und``. Duplicate
    rows are all counted, texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    language = F.coalesce(column(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(language.alias("lang"), text_or_empty(text_col).alias("text"))
    if routing is None:
        (total_bytes,) = texts.selectExpr("nvl(sum(octet_length(text)), 0)").first()
        routing = Routing.to(
            max(
                math.ceil(total_bytes / _BUCKET_BYTES),
                int(spark.conf.get("spark.sql.shuffle.partitions")),
            )
        )

    def count_partition_phrases(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_index, shard in enumerate(_iter_shards(batches, shard_bytes)):
            shard_hash = xxhash.xxh3_64_intdigest(
                f"{TaskContext.get().partitionId()} {shard_index}".encode()
            )
            yield from routing.blocks(
                _count_shard_phrases(shard, max_words), shard_hash
            )

    totals = routing.totals(
        texts.mapInArrow(count_partition_phrases, BLOCK_SCHEMA), min_count
    )
    parsed = derive(totals, parts=r"split(string(key), '\n', 2)")
    n_words = "IF(parts[0] = '', 0, size(split(parts[0], ' ')))"
    return parsed.selectExpr(
        "parts[1] AS lang", "parts[0] AS phrase", f"{n_words} AS n_words", "count"
    )


def score_collocations(counts: DataFrame, covering_percent: int = 50) -> DataFrame:
    """Score the multi-word phrases in the materialized output of ``count_phrases``.

    ``a`` is the phrase count and ``n`` the language's total word count. For each two-way split, ``l`` and ``r`` are the
    counts of the left and right parts, and ``score`` is the exact floor of ``1000000 * a * a / (l * r)``. The split with
    the lowest score is used, with ties going to the leftmost. A phrase is dropped if a longer phrase containing it
    accounts for at least ``covering_percent`` percent of its count.
    """
    phrases = derive(
        counts.where("n_words > 1"), words="split(phrase, ' ')"
    ).withColumnRenamed("count", "a")

    # Checking single-word extensions is enough, since the most frequent containing phrase is always one of them.
    subphrase_expr = "explode(transform(array(1, 2), start -> array_join(slice(words, start, n_words - 1), ' '))) AS phrase"
    subphrases = phrases.where("n_words > 2").selectExpr("lang", subphrase_expr, "a")
    with_extension_counts = phrases.join(
        summarize(subphrases, ["lang", "phrase"], longer="max(a)"),
        ["lang", "phrase"],
        "left",
    )
    candidates = with_extension_counts.where(
        f"longer IS NULL OR 100 * {_to_decimal('longer')} < {int(covering_percent)} * {_to_decimal('a')}"
    )

    splits = derive(candidates, cut="explode(sequence(1, n_words - 1))")
    sides_expr = "array(array(), slice(words, 1, cut), slice(words, cut + 1, n_words))"
    parts = splits.selectExpr(
        "lang", "phrase", "a", "cut", f"posexplode({sides_expr}) AS (side, part)"
    )
    parts = materialize_to_parquet(derive(parts, part="array_join(part, ' ')"))
    part_counts = salted_join(
        parts, counts.selectExpr("lang", "phrase AS part", "count"), ["lang", "part"]
    )
    pivot_exprs = {
        name: f"max(IF(side = {side}, count, NULL))" for side, name in enumerate("nlr")
    }
    score_expr = f"1000000 * {_to_decimal('a')} * a DIV ({_to_decimal('l')} * r)"
    scored = derive(
        summarize(part_counts, ["lang", "phrase", "a", "cut"], pivot_exprs),
        score=score_expr,
    )
    min_scores = summarize(
        scored, ["lang", "phrase", "a", "n"], cut="min(struct(score, cut, l, r))"
    )
    return min_scores.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_collocations(
    docs: DataFrame,
    *,
    top: int = 2_000,
    covering_percent: int = 50,
    **count_kwargs: Any,
) -> DataFrame:
    """Return the ``top`` phrases per language from ``score_collocations``, with a 1-based ``rank``.

    Score ties are broken by descending count, then by phrase in byte order. ``count_kwargs`` are forwarded to
    ``count_phrases``, which documents how nulls and other edge cases are handled.
    """
    scored = score_collocations(
        materialize_to_parquet(count_phrases(docs, **count_kwargs)), covering_percent
    )
    for partition_keys in (f"lang, pmod(xxhash64(phrase), {_RANKING_GROUPS})", "lang"):
        rank_expr = f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY score DESC, a DESC, phrase)"
        scored = derive(scored, rank=rank_expr).where(f"rank <= {int(top)}")
    return scored.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _to_decimal(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(19, 0))"


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in slice_batches(batches):
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= shard_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_shard_phrases(shard: pa.Table, max_words: int) -> pa.Table:
    """Count the phrases in a shard. Each ``key`` is the phrase and its language, separated by a newline."""
    languages = shard["lang"].combine_chunks().cast(pa.binary()).dictionary_encode()
    words, row_indices, segment_ids = _split_words(shard["text"])
    # Assign an id per (language, word) pair so that a single index covers all languages.
    lang_ids = languages.indices.to_numpy().astype(np.int64)[row_indices]
    vocab_size = max(len(words.dictionary), 1)
    word_ids = pa.array(
        lang_ids * vocab_size + words.indices.to_numpy()
    ).dictionary_encode()
    id_to_lang, id_to_word = np.divmod(word_ids.dictionary.to_numpy(), vocab_size)
    vocab = words.dictionary.take(id_to_word)
    vocab_with_lang = pc.binary_join_element_wise(
        vocab, languages.dictionary.take(id_to_lang), b"\n"
    )

    positions = np.arange(len(segment_ids)) + run_starts(segment_ids).cumsum() - 1
    text = np.full(positions.max(initial=-1) + 2, SEPARATOR_ID)
    text[positions] = word_ids.indices.to_numpy() + 1

    keys = [pc.binary_join_element_wise(b"", languages.dictionary, b"\n")]
    counts = [np.bincount(lang_ids, minlength=len(languages.dictionary))]
    for ngrams in FmIndex(text, max_words).ngrams():
        *prefix_ids, last_ids = ngrams.symbols.T - 1
        keys.append(
            pc.binary_join_element_wise(
                *map(vocab.take, prefix_ids), vocab_with_lang.take(last_ids), b" "
            )
        )
        counts.append(ngrams.counts)
    return pa.table({"key": pa.concat_arrays(keys), "count": np.concatenate(counts)})


def _split_words(
    texts: pa.ChunkedArray,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Tokenize texts and return the words in order, along with each word's row index and segment id."""
    encoded = pc.ascii_lower(texts).cast(pa.binary()).to_pylist()
    text_bytes = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    in_word = _IS_WORD_BYTE[text_bytes]
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts).astype(np.int32)),
        pa.py_buffer(text_bytes[in_word]),
    ]
    words = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    row_indices = (
        lengths_to_offsets([len(text) + 1 for text in encoded]).searchsorted(
            starts, "right"
        )
        - 1
    )
    return (
        words,
        row_indices,
        np.flatnonzero(_IS_SEGMENT_DELIMITER[text_bytes]).searchsorted(starts),
    )
