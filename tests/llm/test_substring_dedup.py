import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    random_text,
    run_corpus_sql,
    with_clashing_columns,
    split_words,
)
from weirflow.llm import occurrences, substring_dedup
from weirflow.llm.batches import deterministic_random
from weirflow.llm.jobs import repeated_passages
from weirflow.llm.jobs_sql import REPEATED_PASSAGES
from weirflow.llm.recompression import (
    find_anchor_positions,
    compute_window_signatures,
    decompose_windows,
)
from weirflow.llm.substring_dedup import remove_repeated_passages


def deduplicate_by_brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        results[doc_id] = (
            len(words),
            len(removed),
            [word for index, word in enumerate(words) if index not in removed],
        )
    return results


def assert_matches_brute_force(spark, rows, window):
    deduplicated_rows = remove_repeated_passages(
        make_documents(spark, rows), window
    ).collect()
    actual = {
        row.doc_id: (row.n_words, row.n_removed, split_words(row.text))
        for row in deduplicated_rows
    }
    assert actual == deduplicate_by_brute_force(rows, window)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=30, max_size=80),
    st.integers(1, 30),
    st.lists(st.integers(0, 2)),
)
def test_signatures_match_iff_windows_are_equal(passage, length, separator):
    symbols = passage + separator + passage
    word_hashes = deterministic_random(3)[symbols]
    starts = np.arange(len(symbols) - length + 1)
    windows = [tuple(symbols[start : start + length]) for start in starts]
    signatures = [
        tuple(signature)
        for signature in compute_window_signatures(word_hashes, starts, length).T
    ]
    anchors = (find_anchor_positions(word_hashes, starts, length) - starts).tolist()
    assert (
        len(set(windows))
        == len(set(signatures))
        == len(set(zip(windows, signatures, anchors)))
    )


def test_long_window_decomposes_into_few_segments():
    segments = list(
        decompose_windows(deterministic_random(5000), np.array([500]), 4000)
    )
    assert sum(int(segment.ends[0] - segment.begins[0]) for segment in segments) == 4000
    assert len(segments) < 150


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(1, 300), (7, 2), (20, 2), (20, 5000), (50, 40)]
)
def test_shared_passages_match_brute_force(spark, configure, window, vocabulary):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(window)
    passages = [
        random_text(seed, window + seed % 7 - 2, vocabulary) for seed in range(30)
    ] + ["la " * 70, "ab cd " * 45]
    rows = [
        (
            doc_id * 7 - 100,
            "\n".join(rng.choices(passages + [random_text(doc_id + 50, 9)] * 20, k=5)),
        )
        for doc_id in range(80)
    ]
    rng.shuffle(rows)
    assert_matches_brute_force(spark, rows, window)


def test_handles_very_long_texts_and_high_frequency_passage(spark):
    long_text = random_text(1, 300_000)
    common_passage = random_text(2, 25)
    rows = [
        (1, long_text),
        (2, f"{random_text(3, 5)} {long_text[-900_000:]} {common_passage}"),
        (3, "x " * 600_000),
    ]
    assert_matches_brute_force(
        spark,
        rows + [(n, f"{random_text(n, 4)} {common_passage}") for n in range(4, 600)],
        20,
    )


@pytest.mark.parametrize(
    ("buckets", "fan_out"), [(10**6, occurrences.FAN_OUT), (50, 4)]
)
def test_result_is_independent_of_bucket_count_and_fan_out(
    spark, monkeypatch, buckets, fan_out
):
    monkeypatch.setattr(substring_dedup, "buckets_for", lambda texts: buckets)
    monkeypatch.setattr(occurrences, "FAN_OUT", fan_out)
    rows = [
        (
            n,
            f"{random_text(n, 15)} {random_text(100 + n % 4, 30)} {'la ' * (n % 3) * 15}",
        )
        for n in range(30)
    ]
    assert_matches_brute_force(spark, rows, 20)


def test_preserves_whitespace_and_columns_for_edge_case_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\ta b\nc  y a b c "),
        (3, None),
        (4, ""),
        (None, "z a b c"),
    ]
    rows += [(5, "p q r"), (5, "s p q r")]
    deduplicated_df = remove_repeated_passages(
        with_clashing_columns(make_documents(spark, rows)), window=3
    )
    assert_clashing_columns_preserved(deduplicated_df)
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_words", "n_removed", "removed_spans"
    ) == [
        (None, "z ", 4, 3, [(1, 3)]),
        (1, "a b c", 3, 0, []),
        (1, "a b c", 3, 0, []),
        (2, " x\t  y a b c ", 8, 3, [(1, 3)]),
        (3, None, 0, 0, []),
        (4, "", 0, 0, []),
        (5, "p q r", 3, 0, []),
        (5, "s ", 4, 3, [(1, 3)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        repeated_passages(spark, sample_dir),
        run_corpus_sql(REPEATED_PASSAGES, sample_dir),
    )
