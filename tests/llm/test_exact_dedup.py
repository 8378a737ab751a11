import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    random_text,
    run_corpus_sql,
    with_clashing_columns,
)
from weirflow.llm.exact_dedup import (
    content_hash,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from weirflow.llm.jobs import exact_duplicates
from weirflow.llm.jobs_sql import EXACT_DUPLICATES
from weirflow.session import BLOCK_ROWS

EDGE_CASE_ROWS = [
    (5, "ab"),
    (3, "ab"),
    (3, "ab"),
    (4, "Ab"),
    (6, "ab "),
    (7, None),
    (8, ""),
    (None, "ab"),
    (None, "zz"),
]


@pytest.mark.parametrize(
    "hash_function", [content_hash, F.length], ids=["strong hash", "colliding hash"]
)
def test_only_byte_identical_texts_are_duplicates(spark, hash_function):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)).withColumn(
        "kept", F.lit("replaced")
    )
    marked_df = mark_exact_duplicates(docs, hash_function=hash_function)
    assert_clashing_columns_preserved(marked_df)
    assert collect_sorted_rows(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 3, 4, False),
        (3, 3, 4, True),
        (3, 3, 4, True),
        (4, 4, 1, True),
        (5, 3, 4, False),
        (6, 6, 1, True),
        (7, 7, 2, True),
        (8, 7, 2, False),
    ]
    deduped_df = drop_exact_duplicates(docs, hash_function=hash_function)
    assert deduped_df.dtypes == docs.dtypes
    assert_clashing_columns_preserved(deduped_df)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "zz"),
        (3, "ab"),
        (4, "Ab"),
        (6, "ab "),
        (7, None),
    ]


def test_keeps_largest_id_when_requested(spark):
    deduped_df = drop_exact_duplicates(
        make_documents(spark, EDGE_CASE_ROWS), keep="largest"
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, "zz"),
        (4, "Ab"),
        (5, "ab"),
        (6, "ab "),
        (8, ""),
    ]


def test_handles_hot_key_and_long_texts_with_different_suffixes(spark, configure):
    configure(BLOCK_ROWS, 16)
    long_text = random_text(1, 300_000)
    docs = make_documents(
        spark,
        enumerate(["copy"] * 500 + [long_text + "a", long_text + "b", long_text + "a"]),
    )
    sizes_df = mark_exact_duplicates(docs).groupBy("keep_id", "group_size").count()
    assert collect_sorted_rows(sizes_df, "keep_id", "group_size", "count") == [
        (0, 500, 500),
        (500, 2, 2),
        (501, 1, 1),
    ]


def test_empty_input_returns_empty_output(spark):
    assert mark_exact_duplicates(make_documents(spark, [])).collect() == []
    assert drop_exact_duplicates(make_documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_duplicates(spark, sample_dir),
        run_corpus_sql(EXACT_DUPLICATES, sample_dir),
    )
