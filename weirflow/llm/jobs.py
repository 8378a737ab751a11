"""Prebuilt jobs that apply a single operator to a corpus table and return row-level results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirflow.llm.byte_pairs import (
    BytePairTokenizer,
    add_byte_pair_ids,
    token_ids_to_bytes,
)
from weirflow.llm.chat import format_conversations, extract_loss_texts, parse_turns
from weirflow.llm.collocations import mine_collocations
from weirflow.llm.exact_dedup import KeepPolicy, mark_exact_duplicates
from weirflow.llm.fingerprints import Fingerprinter, add_fingerprints, to_hex
from weirflow.llm.frames import text_or_empty
from weirflow.llm.language_id import add_language, fit_language_model
from weirflow.llm.minhash import SimilarityConfig
from weirflow.llm.mixing import mix_sources
from weirflow.llm.near_dedup import mark_near_duplicates
from weirflow.llm.neighbours import next_doc_column
from weirflow.llm.sentence_pieces import Vocabulary, add_token_ids
from weirflow.llm.spelling import group_spelling_variants, extract_letter_runs
from weirflow.llm.substring_dedup import remove_repeated_passages
from weirflow.llm.tables import read_corpus_table
from weirflow.llm.toxicity import add_toxicity, fit_toxicity
from weirflow.llm.warc import PAGE_ID, REFERS_TO_PAGE_ID, read_warc, write_warc
from weirflow.sources.stores import resolve_output_folder


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Remove repeated passages and return each document's removed word count and a digest of the remaining words."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), window
    )
    normalized_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.nvl(normalized_text, F.lit("")), 256).alias("kept_sha256"),
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilarityConfig = SimilarityConfig(shingle_words=3, threshold=0.85),
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one kept from that cluster."""
    marked_df = mark_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), similarity
    )
    return marked_df.select("doc_id", "n_shingles", "component_id", "kept")


def exact_duplicates(
    spark: SparkSession, data_dir: str, keep: KeepPolicy = "largest"
) -> DataFrame:
    """Return each document's exact-duplicate group. By default, the latest document (largest id) is kept."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_sha256", F.sha2(text_or_empty("text"), 256)
    )
    return mark_exact_duplicates(docs, keep=keep).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and return each page's record metadata."""
    folder = resolve_output_folder(spark, out_dir, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    page_id, refers_to = (
        F.col("headers")[name.lower()].cast("long")
        for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    return read_warc(spark, folder.path).select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def fingerprint_similarities(
    blocks: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Compute each document's fingerprint similarity to its ``edited`` text and to the next document.

    ``blocks`` is the output of ``in_blocks`` and must include ``n_chars``. Together, the two scores
    show which threshold separates revisions from unrelated texts.
    """
    fingerprinted_df = add_fingerprints(
        add_fingerprints(blocks, fingerprinter),
        fingerprinter,
        "edited",
        "edited_fingerprint",
    )
    hashed_df = fingerprinted_df.withColumn("edited_sha256", F.sha2("edited", 256))
    paired_df = hashed_df.withColumn(
        "next_fingerprint", next_doc_column("fingerprint")
    ).where("NOT borrowed")
    fingerprint, edited_fingerprint, next_fingerprint = map(
        F.col, ("fingerprint", "edited_fingerprint", "next_fingerprint")
    )
    return paired_df.select(
        "doc_id",
        F.col("n_chars").cast("long"),
        "edited_sha256",
        to_hex(fingerprint).alias("fingerprint"),
        to_hex(edited_fingerprint).alias("edited_fingerprint"),
        fingerprinter.likeness(fingerprint, edited_fingerprint).alias("near_edited"),
        fingerprinter.likeness(fingerprint, next_fingerprint).alias("near_next"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse the output and return digests of the turns and of the text in loss spans."""
    parsed_df = format_conversations(turns).select(
        "conv_id",
        parse_turns(F.col("text")).alias("turns"),
        F.array_join(extract_loss_texts(F.col("text"), F.col("loss_spans")), "").alias(
            "learned"
        ),
        F.length("text").alias("chars"),
    )
    return parsed_df.selectExpr(
        "conv_id",
        "CAST(size(turns) AS LONG) AS n_turns",
        r"sha2(array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), ''), 256) AS turns_sha256",
        "CAST(length(learned) AS LONG) AS loss_chars",
        "sha2(learned, 256) AS loss_sha256",
        "CAST(chars AS LONG) AS formatted_chars",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` fold (20%)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    scored_df = add_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` fold (25%)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    return add_language(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("likeliest_language").alias("lang_pred"),
        F.col("language_confidence").alias("score"),
        F.expr("language != likeliest_language").alias("rejected"),
    )


def source_mixture(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Sample one shuffled epoch. Without ``weights``, each source is weighted by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"), weights)


def tokenized_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    vocabulary = Vocabulary.load(model_path)
    encoded_df = add_token_ids(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    round_trip = vocabulary.decode(F.col("token_ids")) == text_or_empty("text")
    return encoded_df.select(
        "doc_id", "token_ids", "n_tokens", round_trip.alias("round_trip")
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    tokenizer = BytePairTokenizer.load(vocabulary_path)
    token_ids = F.col("token_ids")
    return add_byte_pair_ids(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        F.col("n_tokens").cast("long"),
        F.sha2(token_ids_to_bytes(token_ids), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(token_ids), 256).alias("decoded_sha256"),
    )


def spelling_variants(
    spark: SparkSession, data_dir: str, min_length: int = 6
) -> DataFrame:
    """Return each frequent word in the documents with its likely spelling correction, if any."""
    words = F.explode_outer(
        extract_letter_runs(F.col("text"), min_length=min_length)
    ).alias("word")
    return group_spelling_variants(
        read_corpus_table(spark, data_dir, "documents").select(words),
        min_length=min_length,
    )


def collocations(spark: SparkSession, data_dir: str, top: int = 2_000) -> DataFrame:
    """Return the word bigrams and trigrams with the highest association scores in each language."""
    return mine_collocations(read_corpus_table(spark, data_dir, "documents"), top=top)


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
