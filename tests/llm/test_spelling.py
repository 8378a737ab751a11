import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm.corpus import make_documents, run_corpus_sql, with_clashing_columns
from weirflow.llm.jobs import spelling_variants
from weirflow.llm.jobs_sql import SPELLING_VARIANTS
from weirflow.llm.spelling import group_spelling_variants, extract_letter_runs


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    mismatch_index = next(
        (
            index
            for index, pair in enumerate(zip(shorter, longer))
            if pair[0] != pair[1]
        ),
        len(shorter),
    )
    return (
        left != right
        and shorter[mismatch_index + (len(left) == len(right)) :]
        == longer[mismatch_index + 1 :]
    )


def variants_by_brute_force(counts, ratio):
    neighbours = {
        word: sorted(
            (-counts[other], other)
            for other in counts
            if is_one_edit_apart(word, other)
        )
        for word in counts
    }
    parents = {
        word: candidates[0][1]
        for word, candidates in neighbours.items()
        if candidates and -candidates[0][0] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def test_variants_match_brute_force(spark):
    rng = random.Random(3)
    words = [
        "".join(rng.choices("ab$é🙂\uffff"[: rng.choice((2, 6))], k=k % 7 + 1))
        for k in range(500)
    ]
    # Cover word lengths just below, just above and far above the threshold at which stems are hashed.
    for stem in (
        "ab" * 31 + "c",
        "ab" * 32,
        "x" * 65,
        "".join(rng.choices("abc", k=20_000)),
    ):
        words += [
            stem,
            stem + "z",
            stem + "y",
            stem[1:],
            stem[:40] + stem[39:],
            stem[:9] + "qq" + stem[11:],
        ]
    counts = {word: rng.choice((1, 2, 2, 4, 8, 16)) for word in words}
    counts |= {"m" * length: 2**length for length in range(2, 9)}

    counts_df = make_documents(
        spark, [*counts.items(), (None, 9), ("", 9)], "spelt STRING, times INT"
    )
    occurrences_df = with_clashing_columns(
        counts_df.selectExpr("spelt", "explode(sequence(1, times)) AS n", "0 AS word")
    )
    actual = sorted(
        group_spelling_variants(
            occurrences_df, "spelt", min_length=2, min_count=2, ratio=2
        ).collect()
    )
    assert actual == variants_by_brute_force(
        {word: n for word, n in counts.items() if len(word) >= 2 and n >= 2}, 2
    )
    assert ("mm", "mmm", "m" * 8, 4, 1, 8) in actual


def test_empty_input_has_no_variants_and_ratio_must_exceed_one(spark):
    empty_df = make_documents(spark, [], "word STRING")
    assert group_spelling_variants(empty_df).isEmpty()
    with pytest.raises(ValueError, match="must exceed 1"):
        group_spelling_variants(empty_df, ratio=1)


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    docs_df = make_documents(
        spark, [(1, "ÉCOLE's a ÿ×B9co-op Ābc"), (2, ""), (3, None)]
    )
    runs = docs_df.select(extract_letter_runs(F.col("text"), min_length=2)).collect()
    assert [row[0] for row in runs] == [["École", "ÿ×b", "co", "op", "bc"], [], None]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        spelling_variants(spark, sample_dir),
        run_corpus_sql(SPELLING_VARIANTS, sample_dir),
    )
