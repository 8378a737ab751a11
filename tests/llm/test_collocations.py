import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    random_text,
    run_corpus_sql,
    with_clashing_columns,
)
from weirflow.llm.collocations import (
    count_phrases,
    mine_collocations,
    score_collocations,
)
from weirflow.llm.fm_index import SEPARATOR_ID, FmIndex
from weirflow.llm.jobs import collocations
from weirflow.llm.jobs_sql import COLLOCATIONS
from weirflow.llm.tallies import Routing

SCHEMA = "lang STRING, text STRING"


def count_by_brute_force(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[pos : pos + size])
                    for pos in range(len(words) - size + 1)
                )
    return counts


def mine_by_brute_force(rows, max_words, min_count, top):
    counts = count_by_brute_force(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), phrase_count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 2 * phrase_count >= counts[lang, words[start:end]]
    }
    scored = defaultdict(list)
    for lang, words in candidates.keys() - subsumed:
        count, splits = counts[lang, words], [
            (words[:pos], words[pos:]) for pos in range(1, len(words))
        ]
        split_counts = [
            (counts[lang, head], counts[lang, tail]) for head, tail in splits
        ]
        score, _, part_counts = min(
            (10**6 * count * count // math.prod(part_counts), k, part_counts)
            for k, part_counts in enumerate(split_counts)
        )
        scored[lang].append(
            (
                -score,
                -count,
                " ".join(words),
                count,
                *part_counts,
                counts[lang, ()],
                score,
            )
        )
    return [
        (lang, rank, *row[2:])
        for lang in sorted(scored)
        for rank, row in enumerate(sorted(scored[lang])[:top], 1)
    ]


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(4)
    fragments = [
        *"aAbcÉé🙂\x00\xa0",
        "a b",
        "x y z",
        *" " * 12,
        *"\t.,;:!?\n\x0b\x0c\r",
    ]
    rows = [
        (lang, "".join(rng.choices(fragments, k=400)))
        for lang in ["en", "und", None, "", "a\nb"] * 12
    ]
    return [
        *rows,
        *rows[:5],
        ("en", None),
        ("none", " .. "),
        ("echo", "ha " * 30),
        ("long", random_text(1, 200_000, 6)),
    ]


@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.lists(st.booleans(), max_size=5),
    st.sampled_from([1, 40_000]),
)
def test_fm_index_counts_ngrams_for_any_extension_order(symbols, directions, spacing):
    text = [symbol * spacing for symbol in symbols] + [SEPARATOR_ID]
    index = FmIndex(np.array(text), len(directions) + 1)
    matches = index.words()
    for is_left in directions:
        matches = index.extend_left(matches) if is_left else index.extend_right(matches)
    expected = Counter(
        ngram
        for pos in range(len(text))
        if SEPARATOR_ID not in (ngram := tuple(text[pos:][: len(directions) + 1]))
    )
    assert sorted(zip(map(tuple, matches.symbols), matches.counts)) == sorted(
        expected.items()
    )


def test_counts_are_exact_across_multiple_shards_and_hops(spark, odd_rows):
    docs = make_documents(spark, odd_rows, SCHEMA).repartition(9)
    counts_df = count_phrases(
        docs, min_count=2, shard_bytes=1, routing=Routing.to(8, most_fan_out=2)
    )
    expected = count_by_brute_force(odd_rows, 3).items()
    assert sorted(counts_df.collect()) == sorted(
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in expected
        if n >= 2
    )


def test_routing_bounds_fan_out_and_balances_blocks_for_millions_of_buckets():
    routing = Routing.to(25_000_000)
    counts = pa.table(
        {
            "key": [b"a long shared beginning %d" % n for n in range(100_000)],
            "count": [1] * 100_000,
        }
    )
    for hop in range(routing.hops):
        (blocks,) = routing.blocks(counts, 2**63 + 5, hop)
        sizes = blocks["n_keys"].to_numpy()
        assert len(sizes) == routing.fan_out <= 512 and sizes.max() < 1.5 * sizes.mean()
    assert routing.fan_out**routing.hops >= 25_000_000


@pytest.mark.parametrize(("max_words", "top"), [(3, 10_000), (4, 7)])
def test_collocations_match_brute_force(spark, odd_rows, max_words, top):
    docs = with_clashing_columns(make_documents(spark, odd_rows, SCHEMA))
    collocations_df = mine_collocations(docs, top=top, max_words=max_words, min_count=3)
    assert sorted(collocations_df.collect()) == mine_by_brute_force(
        odd_rows, max_words, 3, top
    )


def test_scores_are_exact_beyond_64_bits(spark):
    n = 10**15
    counts = [
        ("en", "", 0, 9 * n),
        ("en", "x", 1, n + 1),
        ("en", "y", 1, n),
        ("en", "x y", 2, n),
    ]
    scored_df = score_collocations(
        make_documents(
            spark, counts, "lang STRING, phrase STRING, n_words INT, count LONG"
        )
    )
    assert scored_df.collect() == [("en", "x y", n, n + 1, n, 9 * n, 999_999)]


def test_empty_input_has_no_collocations(spark):
    assert mine_collocations(make_documents(spark, [], SCHEMA)).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        collocations(spark, sample_dir), run_corpus_sql(COLLOCATIONS, sample_dir)
    )
