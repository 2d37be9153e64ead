"""Queries that run the corpus operators, with standard settings, on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from tillhouse.llm.chats import format_chats
from tillhouse.llm.corpus import read_table
from tillhouse.llm.exact_dedup import find_exact_duplicates, normalise_texts
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.line_dedup import remove_repeated_chunks
from tillhouse.llm.mixing import assign_cyclic_weights, mix_sources
from tillhouse.llm.near_dedup import ChosenPathSettings, find_near_duplicates
from tillhouse.llm.repetition import evaluate_repetition
from tillhouse.llm.sentence_pieces import PieceModel, encode_documents
from tillhouse.llm.toxicity import (
    SEED_WORDS,
    fit_chain,
    sample_labelled_examples,
    score_toxicity,
    with_weak_labels,
)
from tillhouse.llm.warc import WarcCollection
from tillhouse.storage.scratch import scratch_path

WEIGHT_CYCLE = (1, 2, 3)


def _is_held_out() -> Column:
    """Return a predicate for the deterministic third of documents held out from language model training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), ChosenPathSettings(shingle_words=2)
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    return encode_documents(read_table(spark, data_dir, "documents"), PieceModel.load())


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and identify the one to keep from each group."""
    docs = read_table(spark, data_dir, "documents")
    digests = normalise_texts(docs).select(
        "doc_id", sha2("normalised", 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, overall and by category."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").dropna()
    examples = with_weak_labels(sample_labelled_examples(docs, labels))
    return score_toxicity(docs, fit_chain(examples, [*SEED_WORDS, "toxic"]))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that is a prefix of a longer one."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE)).documents


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the line chunks and passages of over 50 words that occur earlier in the corpus."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read them back and return per-page metadata."""
    collection = WarcCollection(spark, scratch_path(spark, "warc"))
    collection.write(read_table(spark, data_dir, "pages"))
    payload_exprs = (
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    return collection.read_pages(collection.index()).selectExpr(
        "page_id", *payload_exprs, "record_type", "refers_to"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated n-gram and line fractions, and whether it passes the quality rules."""
    return evaluate_repetition(read_table(spark, data_dir, "documents"))
