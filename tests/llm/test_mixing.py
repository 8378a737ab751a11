import math
from collections import Counter

import numpy as np
import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)
from weirflow.llm.jobs import source_mixture
from weirflow.llm.mixing import mix_sources, poisson_quantiles
from weirflow.llm.tables import read_corpus_table
from weirflow.session import BLOCK_ROWS, BROADCAST_BYTES

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, source STRING"


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = (
        "CASE WHEN id < 1000 THEN 'books' WHEN id < 5000 THEN 'news' ELSE 'web' END"
    )
    return spark.range(21_000).selectExpr(
        "id AS doc_id",
        "string(id) AS text",
        f"{source_expr} AS source",
        "if(id < 1000, 20, 1) AS tokens",
    )


@pytest.mark.parametrize("mean", [1e-9, 0.3, 1.0, 7.5, 2000.0])
def test_quantiles_invert_poisson_cdf(mean):
    probabilities = np.linspace(1e-6, 1 - 1e-6, 501)
    pmf = [
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(3000)
    ]
    assert (
        poisson_quantiles(mean, probabilities).tolist()
        == np.searchsorted(np.cumsum(pmf), probabilities).tolist()
    )


def test_mixture_matches_source_weights_in_random_order(docs):
    mixed_pdf = mix_sources(
        docs, {"books": 1, "web": 3, "absent": 5}, epochs=2
    ).toPandas()
    assert Counter(mixed_pdf.source) == pytest.approx(
        {"books": 10_500, "web": 31_500}, rel=0.03
    )
    copy_counts = mixed_pdf[mixed_pdf.source == "books"].doc_id.value_counts()
    assert copy_counts.var() == pytest.approx(10.5, rel=0.15)
    assert not mixed_pdf.duplicated(["doc_id", "copy"]).any()
    assert (mixed_pdf.source[:2000] == "books").mean() == pytest.approx(0.25, abs=0.04)
    assert (mixed_pdf.doc_id.diff() == 0).mean() < 0.005


def test_default_shares_are_proportional_to_sqrt_of_source_size(docs):
    row_counts_df = mix_sources(docs).groupBy("source", "target_share").count()
    shares, counts = zip(*collect_sorted_rows(row_counts_df, "target_share", "count"))
    assert shares == pytest.approx((1 / 7, 2 / 7, 4 / 7)) and counts == pytest.approx(
        (3000, 6000, 12_000), rel=0.05
    )
    token_counts_df = (
        mix_sources(docs, {"books": 1, "news": 1}, size_col="tokens")
        .groupBy("source")
        .sum("tokens")
    )
    assert dict(token_counts_df.collect()) == pytest.approx(
        {"books": 20_000, "news": 20_000}, rel=0.1
    )


def test_sampling_depends_on_seed_but_not_query_plan(docs, configure):
    expected = collect_sorted_rows(mix_sources(docs), "doc_id", "copy")
    assert collect_sorted_rows(mix_sources(docs, seed=1), "doc_id", "copy") != expected
    configure(BROADCAST_BYTES, 0)
    configure(BLOCK_ROWS, 500)
    assert (
        collect_sorted_rows(mix_sources(docs.repartition(5)), "doc_id", "copy")
        == expected
    )


def test_oversamples_tiny_source_at_high_rate(spark):
    copies = collect_sorted_rows(
        mix_sources(
            make_documents(spark, [(1, "a", "tiny")], DOCUMENT_SCHEMA), epochs=5000
        ),
        "copy",
    )
    assert len(copies) == pytest.approx(5000, rel=0.06) and copies == [
        (n,) for n in range(len(copies))
    ]


def test_mixture_includes_all_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, random_text(1, 100_000), "web"),
        (3, "a", "web"),
        (3, "a", "web"),
    ]
    mixed_df = mix_sources(
        with_clashing_columns(make_documents(spark, rows, DOCUMENT_SCHEMA)),
        {"": 1, "web": 1},
        epochs=12,
    )
    assert_clashing_columns_preserved(mixed_df)
    counts = Counter(collect_sorted_rows(mixed_df, "doc_id", "text", "source"))
    assert counts.keys() == set(rows) and counts[rows[-1]] % 2 == 0
    assert collect_sorted_rows(
        mixed_df.select("repeat_rate").distinct(), "repeat_rate"
    ) == [(10,), (15,)]


def test_handles_empty_input_and_non_positive_weights(spark, docs):
    assert mix_sources(make_documents(spark, [], DOCUMENT_SCHEMA)).collect() == []
    assert mix_sources(docs, {"web": 0}).collect() == []
    with pytest.raises(ValueError):
        mix_sources(docs, {"web": -1})


def test_sample_mixture_matches_reference_implementation(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    hashed_rows = docs_df.selectExpr(
        "doc_id", "nvl(source, '')", "xxhash64(0, doc_id)"
    ).collect()
    sizes = Counter(source for _, source, _ in hashed_rows)
    expected = []
    for doc_id, source, doc_hash in sorted(hashed_rows):
        rate = (
            math.sqrt(sizes[source])
            / sum(map(math.sqrt, sizes.values()))
            * len(hashed_rows)
            / sizes[source]
        )
        probability = doc_hash % 2**64 / 2**64
        copy_index = 0
        while (
            probability := probability
            - rate**copy_index * math.exp(-rate) / math.factorial(copy_index)
        ) >= 0:
            expected.append((doc_id, copy_index))
            copy_index += 1
    assert (
        collect_sorted_rows(source_mixture(spark, sample_dir), "doc_id", "copy")
        == expected
    )
