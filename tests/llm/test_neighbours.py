import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import make_documents
from weirflow.llm.neighbours import in_blocks, next_doc_column


@pytest.mark.parametrize(
    "ids", [[], [5], [-(2**63), -65, -64, -1, 0, 63, 64, 10**12, 2**63 - 1]]
)
def test_pairs_each_document_with_next_smaller_id_and_wraps_around(spark, ids):
    blocks_df = in_blocks(make_documents(spark, [(doc_id, None) for doc_id in ids]))
    paired_df = blocks_df.withColumn("next_id", next_doc_column("doc_id")).where(
        "NOT borrowed"
    )
    assert collect_sorted_rows(paired_df, "doc_id", "next_id") == list(
        zip(ids, ids[-1:] + ids[:-1])
    )
