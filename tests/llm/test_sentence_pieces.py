import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)
from weirflow.llm.jobs import tokenized_documents
from weirflow.llm.sentence_pieces import (
    DEFAULT_MODEL,
    SPACE_MARKER,
    Vocabulary,
    add_token_ids,
)
from weirflow.llm.viterbi import Segmenter


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/{DEFAULT_MODEL}"
    )


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encode(vocabulary):
    segmenter = Segmenter(vocabulary.pieces, vocabulary.byte_ids, vocabulary.is_bpe)
    return lambda text: segmenter.encode([text and vocabulary.prefix + text])[0].as_py()


@settings(max_examples=600, deadline=None)
@given(
    st.text(st.characters(codec="utf-8", exclude_characters=SPACE_MARKER))
    | st.text(" \n\r\t=-.aehnrst", max_size=90)
)
def test_token_ids_match_sentencepiece(library, encode, text):
    assert encode(text) == library.encode(text)


def test_merge_tie_breaking_matches_sentencepiece(library, encode):
    for text in [
        f"a{pattern * count}b"
        for pattern in (" ", "=", "a", "ab")
        for count in range(70)
    ]:
        assert encode(text) == library.encode(text)


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.text("ab ", min_size=2, max_size=4), st.floats(-9, -0.1)),
    st.text("ab ", max_size=10),
)
def test_unigram_segmentation_maximises_score(multi_char_scores, text):
    scores = multi_char_scores | {"a": -3.5, "b": -2.5, " ": -4.5}
    pieces = {
        piece: (token_id, score)
        for token_id, (piece, score) in enumerate(scores.items())
    }
    tokens = [
        list(scores)[token_id]
        for token_id in Segmenter(pieces, (), is_bpe=False).encode([text])[0].as_py()
    ]

    def compute_best_score(suffix):
        return max(
            (
                score + compute_best_score(suffix[len(p) :])
                for p, score in scores.items()
                if suffix.startswith(p)
            ),
            default=0,
        )

    assert "".join(tokens) == text and sum(map(scores.get, tokens)) == pytest.approx(
        compute_best_score(text)
    )


def test_edge_case_texts_round_trip(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        "  a  ",
        "<s> <0x41> ▁x \x00 🧑‍🚒 𠜎",
        "a",
        "a",
        random_text(1, 200_000),
        "ab" * 50_000,
    ]
    encoded_df = add_token_ids(
        with_clashing_columns(make_documents(spark, [(None, text) for text in texts])),
        vocabulary,
    )
    assert_clashing_columns_preserved(encoded_df)
    rows = encoded_df.withColumn(
        "decoded", vocabulary.decode(F.col("token_ids"))
    ).collect()
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert [row.n_tokens for row in rows[:3]] == [0, 0, 1]
    assert add_token_ids(make_documents(spark, []), vocabulary).collect() == []


def test_decode_skips_special_and_invalid_token_ids(spark, vocabulary, library):
    # These token ID lists are intentionally malformed.
    rows = [
        (None,),
        ([],),
        ([1, *library.encode("ok"), None, -1, 10**6, 2],),
        ([vocabulary.byte_ids[0xFF]],),
    ]
    decoded_df = make_documents(spark, rows, "ids ARRAY<INT>").select(
        vocabulary.decode(F.col("ids"))
    )
    assert [text for (text,) in decoded_df.collect()] == ["", "", "ok", "�"]


def test_job_matches_sentencepiece_on_all_sample_documents(spark, sample_dir, library):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        docs_df.join(tokenized_documents(spark, sample_dir), "doc_id", "left")
        .toArrow()
        .to_pylist()
    )
    assert all(
        row["round_trip"] and row["token_ids"] == library.encode(row["text"])
        for row in rows
    )
