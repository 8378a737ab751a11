import random
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    random_text,
    run_corpus_sql,
    with_clashing_columns,
    split_words,
)
from weirflow.llm import near_dedup
from weirflow.llm.batches import deterministic_random
from weirflow.llm.components import connected_components
from weirflow.llm.jobs import near_duplicates
from weirflow.llm.jobs_sql import NEAR_DUPLICATES
from weirflow.llm.minhash import min_max_signatures
from weirflow.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from weirflow.session import BLOCK_ROWS, BROADCAST_BYTES


def components_by_brute_force(nodes, edges):
    component_by_node = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((component_by_node[src], component_by_node[dst]))
        component_by_node = {
            node: low if label == high else label
            for node, label in component_by_node.items()
        }
    return component_by_node


def groups_by_brute_force(rows):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text.lower())
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    return sorted(
        (node, len(shingles[node]), label)
        for node, label in components_by_brute_force(shingles, edges).items()
    )


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("block_members", [500, 6])
def test_clusters_chains_and_boilerplate_match_brute_force(
    spark, configure, block_members
):
    if block_members < 500:
        configure(BLOCK_ROWS, 16)
        configure(BROADCAST_BYTES, 0)
    base_words = random_text(3, 400).split()
    cluster = [
        apply_random_edits(random_text(1, 150), seed, 1 + seed % 3)
        for seed in range(70)
    ]
    boilerplate = [
        f"{random_text(2, 80)} {random_text(100 + seed, 6 + seed % 25)}"
        for seed in range(50)
    ]
    chain = [" ".join(base_words[start : start + 100]) for start in range(0, 300, 9)]
    paired_texts = [
        f"{random_text(4, 90)} {random_text(200 + seed // 2, 30)} end{seed}"
        for seed in range(40)
    ]
    texts = cluster + boilerplate + chain + paired_texts + cluster[:3] * 20
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    marked_df = mark_near_duplicates(
        make_documents(spark, rows), block_members=block_members
    )
    assert collect_sorted_rows(
        marked_df, "doc_id", "n_shingles", "component_id"
    ) == groups_by_brute_force(rows)


def test_handles_edge_case_rows_and_exact_similarity_threshold(spark):
    words = random_text(1, 104).split()
    long_text = random_text(2, 200_000, 10**6)
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    rows += [
        (4, None),
        (5, ""),
        (6, " \n"),
        (7, "Two words"),
        (7, "Two words"),
        (8, "two\tWORDS"),
        (None, "two words"),
    ]
    rows += [(9, "É"), (10, "é"), (11, long_text), (12, f"{long_text} more")]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    marked_df = mark_near_duplicates(docs_df)
    assert_clashing_columns_preserved(marked_df)
    assert collect_sorted_rows(
        marked_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == [
        (None, 1, 7, False),
        (1, 100, 1, True),
        (2, 80, 1, False),
        (3, 79, 3, True),
        (4, 0, 4, True),
        (5, 0, 5, True),
        (6, 0, 6, True),
        (7, 1, 7, True),
        (7, 1, 7, True),
        (8, 1, 7, False),
        (9, 1, 9, True),
        (10, 1, 10, True),
        (11, 199_996, 11, True),
        (12, 199_997, 11, False),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == collect_sorted_rows(
        marked_df.where("kept"), "doc_id"
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(make_documents(spark, [])).collect() == []


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    shingle_hashes = deterministic_random(200 * 50).reshape(200, 50)
    matches = min_max_signatures(
        list(shingle_hashes[:, :45]), 64
    ) == min_max_signatures(list(shingle_hashes[:, 5:]), 64)
    assert matches[:, :64].mean() == pytest.approx(0.8, abs=0.015)
    assert matches[:, 64:].mean() == pytest.approx(0.8, abs=0.015)
    assert np.all(matches.reshape(-1, 8), axis=1).mean() == pytest.approx(
        0.8**8, abs=0.02
    )


@pytest.mark.parametrize("task_links", [10**6, 50])
def test_connected_components_of_long_paths_and_random_graph(
    spark, configure, task_links
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    shuffled = rng.sample(range(200, 300), 100)
    edges = (
        [(n, n + 1) for n in range(100)]
        + list(zip(shuffled, shuffled[1:]))
        + [(999, n) for n in range(900, 950)]
    )
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(130)]
    expected = components_by_brute_force(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        make_documents(spark, edges, "a LONG, b LONG").repartition(8), task_links
    )
    assert collect_sorted_rows(components_df, "node", "component") == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        near_duplicates(spark, sample_dir), run_corpus_sql(NEAR_DUPLICATES, sample_dir)
    )


def test_duplicate_rows_do_not_increase_tile_size(spark, monkeypatch):
    joined_row_counts = []
    original_links = near_dedup._links

    def links_spy(tiles, texts, similarity):
        joined_row_counts.append(tiles.join(texts, "node").count())
        return original_links(tiles, texts, similarity)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    text = random_text(1, 60)
    marked_df = mark_near_duplicates(
        make_documents(spark, [(1, text)] * 3000 + [(2, f"{text} more")])
    )
    counts_df = marked_df.groupBy("doc_id", "component_id").count()
    assert collect_sorted_rows(counts_df, *counts_df.columns) == [
        (1, 1, 3000),
        (2, 1, 1),
    ] and joined_row_counts == [2]
