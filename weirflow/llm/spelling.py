"""Group words with their misspellings using a permuterm index.

Each word gets a terminator and is rotated. Dropping the last character of a rotation leaves its *stem*. Words that
differ by a substitution at that position have rotations with the same stem, and the word with that character deleted
has the stem as a full rotation. In the sorted rotations, each stem's range therefore contains all words at edit
distance 1 for one position, with at most one word per letter of the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirflow.functions.expressions import derive, summarize
from weirflow.llm.frames import column
from weirflow.operators.joins import salted_join
from weirflow.operators.series import FULL_FRAME
from weirflow.workspace import materialize_to_parquet

# Latin-1 letters, for use inside a regex character class.
LATIN_LETTERS = r"A-Za-z\xC0-\xFF"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Sentinel bytes that never occur in UTF-8: the word terminator, and the prefix that marks a hashed stem.
_TERMINATOR, _DIGESTED = b"\xff", b"\xfe"
# Longer stems are hashed, because the total size of a word's rotations is quadratic in its length.
_MAX_UNHASHED_LENGTH = 64

_ROTATIONS_PER_BATCH = 1 << 16
_ROTATION_SCHEMA = pa.schema(
    {
        "stem": pa.binary(),
        "rank": pa.int64(),
        "is_whole": pa.bool_(),
        "starts_run": pa.bool_(),
    }
)


def extract_letter_runs(
    text: Column, letters: str = LATIN_LETTERS, min_length: int = 1
) -> Column:
    """Extract maximal runs of at least ``min_length`` letters, lowercasing only A-Z. Null input gives null."""
    runs = F.regexp_extract_all(text, F.lit(f"[{letters}]{{{min_length},}}"), 0)
    return F.transform(
        runs, lambda run: F.when(F.lower(run) == run, run).otherwise(_ascii_lower(run))
    )


def group_spelling_variants(
    occurrences: DataFrame,
    word_col: str = "word",
    *,
    min_length: int = 6,
    min_count: int = 5,
    ratio: int = 5,
) -> DataFrame:
    """Return each distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences (``n``).

    Words are neighbours if they differ by one inserted, deleted or substituted code point, and ``n_near`` counts a
    word's neighbours. Its ``form`` is the most frequent neighbour, with ties broken in code-point order, provided that
    it occurs at least ``ratio`` times as often; ``form_n`` is its count. ``root`` is the end of the chain of forms.

    Duplicate rows are counted. Null and empty words and all other columns are ignored, and empty input gives no rows.
    Words may be of any length; beyond 64 code points they are compared by 128-bit digests.
    """
    if ratio <= 1:
        raise ValueError("The ratio must exceed 1, or forms could lead in a circle.")
    words = occurrences.select(column(word_col).cast("string").alias("word"))
    counts = summarize(words, ["word"], n="count(*)")
    # Tying the length check to the count prevents predicate pushdown, so it runs per distinct word, not per occurrence.
    frequent_words = materialize_to_parquet(
        counts.where(
            f"IF(length(word) >= {max(min_length, 1)}, n, NULL) >= {min_count}"
        )
    )

    sort_order = F.desc("n"), F.asc("word")
    sorted_words = frequent_words.repartitionByRange(*sort_order).sortWithinPartitions(
        *sort_order
    )
    ranked = materialize_to_parquet(
        derive(sorted_words, rank="monotonically_increasing_id()")
    )

    neighbours = materialize_to_parquet(
        _aggregate_neighbours(ranked).join(ranked.select("rank", "n"), "rank")
    )
    candidate_forms = salted_join(
        neighbours,
        ranked.selectExpr("rank AS nearest", "word AS form", "n AS form_n"),
        ["nearest"],
    )
    forms = materialize_to_parquet(
        candidate_forms.where(f"form_n >= {ratio} * n").drop("n", "n_near")
    )
    joined = ranked.join(neighbours.select("rank", "n_near"), "rank", "left").join(
        _resolve_root_forms(forms), "rank", "left"
    )
    return joined.selectExpr(
        "word",
        "form",
        "nvl(root, word) AS root",
        "n",
        "nvl(n_near, 0) AS n_near",
        "form_n",
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _aggregate_neighbours(ranked: DataFrame) -> DataFrame:
    """For each word with neighbours, return their count and lowest rank, using one scan of each stem's range."""
    schema = "stem BINARY, rank LONG, is_whole BOOLEAN, starts_run BOOLEAN"
    rotations = (
        ranked.select("word", "rank")
        .mapInArrow(_generate_rotations, schema)
        .repartitionByRange("stem")
    )
    stem_window = f"OVER (PARTITION BY stem ORDER BY is_whole, rank {FULL_FRAME})"
    longer_rank = "IF(is_whole, NULL, rank)"
    with_stem_stats = derive(
        rotations,
        shorter=f"min(IF(is_whole, rank, NULL)) {stem_window}",
        n_longer=f"count({longer_rank}) {stem_window}",
        first=f"first({longer_rank}) {stem_window}",
        second=f"nth_value({longer_rank}, 2) {stem_window}",
        # Deleting any character of a run gives the same word, so only count the first character of each run.
        n_inserted=f"count_if(starts_run) {stem_window}",
    )
    stem_neighbours = with_stem_stats.selectExpr(
        "rank",
        "IF(is_whole, n_inserted, n_longer - 1 + int(starts_run AND shorter IS NOT NULL)) AS n_near",
        "IF(is_whole, first, least(shorter, IF(rank = first, second, first))) AS nearest",
    )
    return summarize(
        stem_neighbours.where("n_near > 0"),
        ["rank"],
        n_near="sum(n_near)",
        nearest="min(nearest)",
    )


def _generate_rotations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each rotation of each word under two stems: one without its last character, and the full rotation."""
    rows = []
    for batch in batches:
        for word, rank in zip(batch["word"].to_pylist(), batch["rank"].to_pylist()):
            rows += [
                (stem, rank, False, not pos or word[pos] != word[pos - 1])
                for pos, stem in enumerate(_rotation_stems(word, 1))
            ]
            rows += [(stem, rank, True, False) for stem in _rotation_stems(word, 0)]
            if len(rows) >= _ROTATIONS_PER_BATCH:
                yield pa.record_batch(list(zip(*rows)), _ROTATION_SCHEMA)
                rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows)), _ROTATION_SCHEMA)


def _rotation_stems(word: str, n_skipped: int) -> list[bytes]:
    """Return the word's rotation at each position, omitting the ``n_skipped`` characters that start there."""
    positions = range(len(word) - n_skipped + 1)
    if len(word) - n_skipped <= _MAX_UNHASHED_LENGTH:
        return [
            word[pos + n_skipped :].encode() + _TERMINATOR + word[:pos].encode()
            for pos in positions
        ]
    prefix_digests = _prefix_digests(word)
    suffix_digests = _prefix_digests(word[::-1])[::-1]
    return [
        _DIGESTED
        + xxhash.xxh3_128_digest(suffix_digests[pos + n_skipped] + prefix_digests[pos])
        for pos in positions
    ]


def _prefix_digests(word: str) -> list[bytes]:
    hasher = xxhash.xxh3_128()
    digests = [hasher.digest()]
    for character in word:
        hasher.update(character.encode())
        digests.append(hasher.digest())
    return digests


def _resolve_root_forms(forms: DataFrame) -> DataFrame:
    """Resolve root forms by pointer jumping. Counts grow geometrically along a chain, so few iterations are needed."""
    resolved = derive(forms, root="form")
    while True:
        next_hops = resolved.selectExpr(
            "rank AS nearest", "struct(nearest, root) AS onward"
        )
        joined = materialize_to_parquet(
            salted_join(resolved, next_hops, ["nearest"], "left")
        )
        resolved = derive(
            joined,
            nearest="nvl(onward.nearest, nearest)",
            root="nvl(onward.root, root)",
        ).drop("onward")
        if joined.where("onward IS NOT NULL").isEmpty():
            return resolved
