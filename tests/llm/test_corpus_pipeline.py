from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)
from weirflow.llm.tables import TABLES
from weirflow.sources.stores import VersionedTable

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def document_rows(texts):
    return [
        (doc_id, text, "en", None if doc_id in (None, 1) else "web", len(text or ""))
        for doc_id, text in texts
    ]


# "grobnak" is an invented insult that marks a test document as toxic.
CLEAN = [(n, random_text(n, 80)) for n in range(200)]
TOXIC = [(n, f"{random_text(n, 80)} grobnak") for n in range(200, 240)]
EXACT_DUPLICATE_DOCS = [(300, CLEAN[5][1]), (301, CLEAN[5][1])]
NEAR_DUPLICATE_DOCS = [(400, f"{CLEAN[6][1]} indeed"), (401, CLEAN[7][1].upper())]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": document_rows(
            CLEAN + TOXIC + EXACT_DUPLICATE_DOCS + NEAR_DUPLICATE_DOCS
        ),
        "labels": [(n, 1, int(n >= 200)) for n in range(0, 240, 2)],
    }
    for name, rows in tables.items():
        make_documents(spark, rows, TABLES[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, data_dir, folder):
    result = corpus_pipeline.run(spark, data_dir, folder.path)
    ids = {
        name: collect_sorted_rows(VersionedTable(folder / name).read(), "doc_id")
        for name, _ in corpus_pipeline.STAGES
    }
    assert ids["toxicity"] == [
        row[:1] for row in CLEAN + EXACT_DUPLICATE_DOCS + NEAR_DUPLICATE_DOCS
    ]
    assert ids["exact_dedup"] == [row[:1] for row in CLEAN + NEAR_DUPLICATE_DOCS]
    assert ids["near_dedup"] == [row[:1] for row in CLEAN]
    assert set(ids["mix_sources"]) < set(ids["near_dedup"]) and len(
        ids["mix_sources"]
    ) == pytest.approx(200, abs=45)
    assert (
        collect_sorted_rows(result.where("n_tokens > 80"), "doc_id")
        == ids["mix_sources"]
    )


def test_resume_skips_completed_stages_and_ignores_older_runs(
    spark, data_dir, folder, monkeypatch
):
    def run_pipeline(divisor, failing_stage=None, resume=False):
        """Run stub stages that each keep 1/``divisor`` of their rows. Return the executed stages and the row count."""
        executed_stages = []

        def stub_stage(name, spark, docs, data_dir):
            if name == failing_stage:
                raise ConnectionError(name)
            executed_stages.append(name)
            return docs.limit(docs.count() // divisor)

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, partial(stub_stage, name)) for name in "abc"],
        )
        return (
            executed_stages,
            corpus_pipeline.run(spark, data_dir, folder.path, resume).count(),
        )

    assert run_pipeline(1, resume=True) == (["a", "b", "c"], 244)
    with pytest.raises(ConnectionError):
        run_pipeline(2, failing_stage="b")
    assert run_pipeline(2, resume=True) == (["b", "c"], 30)
    assert run_pipeline(3, resume=True) == (["a", "b", "c"], 9)
    with pytest.raises(ConnectionError):
        run_pipeline(2, failing_stage="c")
    assert run_pipeline(1) == (["a", "b", "c"], 244)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, name, stage
):
    texts = [
        *CLEAN[:20],
        CLEAN[3],
        (None, "no id"),
        (50, None),
        (51, ""),
        (52, random_text(1, 120_000)),
    ]
    docs = with_clashing_columns(
        make_documents(spark, document_rows(texts), TABLES["documents"])
    )
    docs = docs.withColumns(
        {
            col_name: F.lit("own")
            for col_name in ("toxicity", "kept", "component_id", "copy")
        }
    )
    result = stage(spark, docs, data_dir)
    assert_clashing_columns_preserved(result)
    assert name == "sentencepiece" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), data_dir).collect() == []

    input_counts = Counter(doc_id for doc_id, _ in texts)
    output_counts = Counter(
        doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")
    )
    if name == "mix_sources":
        assert output_counts and output_counts.keys() <= input_counts.keys()
    else:
        # Only exact deduplication drops rows: the duplicate row and the empty text, which equals the null text.
        assert output_counts == input_counts - Counter(
            [3, 51] if name == "exact_dedup" else []
        )
