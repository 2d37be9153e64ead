"""Corpus preprocessing pipeline: language filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the input schema, including extra columns. Texts are never truncated, and empty input produces
empty output. The first stage drops null and empty texts, which have no language. The second drops rows
with a null ``doc_id`` and deduplicates on ``doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_table
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.language_id import drop_unidentified, fit_language_model
from tillhouse.llm.mixing import assign_cyclic_weights, resample_documents
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.queries import WEIGHT_CYCLE
from tillhouse.llm.sentence_pieces import PieceModel, encode_documents
from tillhouse.storage.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts that match none of its languages.

    Texts with no letters are dropped, including null and empty ones. If no row is labelled, all rows are
    dropped. Rows with a null ``lang`` are excluded from training but still classified. Null ids and
    duplicate rows are classified like any other row.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null, empty and blank texts count as duplicates of each other. Also drops rows with a null ``doc_id``
    and deduplicates on ``doc_id``.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Texts are connected if their five-word shingles have a Jaccard similarity of at least 0.8. Texts with no
    words never match and are all kept. Also drops rows with a null ``doc_id`` and deduplicates on ``doc_id``.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, to match source weights that cycle through 1, 2, 3.

    The null source is assigned its weight last. Texts with no words and rows with a null ``doc_id`` are
    dropped, and rows sharing a ``doc_id`` count once.
    """
    return resample_documents(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE))


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row as SentencePiece token ids, validated by round-trip decoding.

    Null and empty texts produce no tokens. Null ids and duplicate rows are encoded like any other row.
    """
    return encode_documents(docs, PieceModel.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
