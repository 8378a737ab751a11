import random
import struct
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)
from weirflow.llm.byte_pairs import (
    DEFAULT_VOCABULARY,
    BytePairTokenizer,
    add_byte_pair_ids,
)
from weirflow.llm.jobs import byte_pair_digests
from weirflow.llm.merge_tree import MergeTable

END_OF_TEXT = "<|endoftext|>"
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*" \n\t\x85\x1c'srelvd=1é", END_OF_TEXT, END_OF_TEXT[:7]]),
    max_size=40,
).map("".join)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(f"{tokenizer_dir}/{DEFAULT_VOCABULARY}")


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return BytePairTokenizer.load()


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def merge_by_brute_force(word, rules):
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        word = (*word[:pos], rules[rank][2], *word[pos + 2 :])
    return word


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=20).map(tuple), max_size=6),
    st.lists(
        st.tuples(*[st.integers(0, 4)] * 3),
        max_size=12,
        unique_by=lambda rule: rule[:2],
    ),
)
def test_merge_table_applies_leftmost_lowest_rank_merge_first(words, rules):
    symbols, lengths = MergeTable.of(rules).apply(
        np.array(sum(words, ()), int), np.array([*map(len, words)], int)
    )
    expected = [merge_by_brute_force(word, rules) for word in words]
    assert tuple(symbols) == sum(expected, ()) and list(lengths) == [
        *map(len, expected)
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(codec="utf-8")) | EDGE_CASE_TEXTS, max_size=4))
def test_token_ids_match_reference_tokenizer_and_round_trip(library, vocabulary, texts):
    ids = vocabulary.encode_texts(pa.array(texts, pa.string()))
    assert (
        ids.to_pylist() == reference_token_ids(library, texts)
        and vocabulary.decode_lists(ids).to_pylist() == texts
    )


def test_letters_newer_than_reference_unicode_tables_are_split_identically(
    library, vocabulary
):
    texts = [
        f"a{letter}'s 1{letter}'s"
        for letter in "\u0558\u1c89\ua7ce\U00011de0\U0002ebf0\U000323b0"
    ]
    assert vocabulary.encode_texts(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)), st.booleans())
def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    library, vocabulary, ids, special_tokens
):
    decoded = vocabulary.decode_lists(
        pa.array([ids], pa.list_(pa.int32())), special_tokens=special_tokens
    )
    assert decoded.to_pylist() == [
        library.decode(ids, skip_special_tokens=not special_tokens)
    ]


def test_special_tokens_can_be_encoded_as_plain_text(library, vocabulary):
    plain_tokenizer = Tokenizer.from_str(library.to_str())
    texts = [f"a {END_OF_TEXT}{END_OF_TEXT} b"]
    plain_tokenizer.encode_special_tokens = True
    assert vocabulary.encode_texts(
        pa.array(texts), special_tokens=False
    ).to_pylist() == reference_token_ids(plain_tokenizer, texts)


def test_rejects_vocabulary_that_is_not_plain_byte_level(tokenizer_dir):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairTokenizer.load(f"{tokenizer_dir}/word_bpe_49k.json")


def test_encodes_edge_case_rows_without_truncation_and_preserves_other_columns(
    spark, library, vocabulary
):
    long_word = "".join(random.Random(1).choices("etaoin", k=9_000))
    texts = [
        None,
        "",
        "same",
        "same",
        random_text(1, 150_000),
        f"{long_word} {'=' * 5_001}",
    ]
    docs = with_clashing_columns(make_documents(spark, enumerate(texts))).withColumn(
        "n_tokens", F.lit("old")
    )
    encoded_df = add_byte_pair_ids(docs, vocabulary)
    encoded_df = encoded_df.withColumn(
        "decoded", vocabulary.decode(F.col("token_ids"))
    ).cache()
    actual = encoded_df.toArrow().sort_by("doc_id").to_pydict()
    assert actual["token_ids"] == reference_token_ids(library, texts) and actual[
        "n_tokens"
    ] == [*map(len, actual["token_ids"])]
    assert actual["decoded"] == [text or "" for text in texts]
    assert_clashing_columns_preserved(encoded_df)
    assert add_byte_pair_ids(make_documents(spark, []), vocabulary).isEmpty()
    assert vocabulary.decode_lists(
        pa.array([None, [None, -1, 64]], pa.list_(pa.int32()))
    ).to_pylist() == ["", "a"]


def test_sample_document_digests_match_reference_tokenizer(spark, sample_dir, library):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    expected = [
        (
            doc_id,
            len(ids),
            *(sha256(data).hexdigest() for data in (packed, decoded.encode())),
        )
        for doc_id, ids in zip(
            docs["doc_id"], reference_token_ids(library, docs["text"])
        )
        for packed, decoded in [
            (
                struct.pack(f"<{len(ids)}I", *ids),
                library.decode(ids, skip_special_tokens=False),
            )
        ]
    ]
    digests_df = byte_pair_digests(spark, sample_dir).cache()
    assert (
        collect_sorted_rows(
            digests_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
        )
        == expected
    )
