"""Language identification by string-kernel classification.

Texts are compared with the blended-spectrum presence kernel: the number of distinct n-grams they share,
over all lengths up to ``max_ngram``, normalised to 1 for identical texts. A one-vs-rest kernel ridge
regression is fitted for each language (Ionescu, Popescu and Cahill, 2014). The Nyström
method restricts the solution to a few hundred landmark texts (Williams and Seeger, 2001), so tasks
only have to accumulate small normal equations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from tillhouse.llm.arrays import RaggedArray, as_bytes, distinct, intersection_sizes
from tillhouse.llm.batches import chunks, map_chunks
from tillhouse.llm.corpus import sanitise_text
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.storage.scratch import materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

_BUCKET_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TRAINING_TASKS = 16

# Translation table that maps non-letter ASCII characters to spaces.
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class KernelSettings:
    """Training hyperparameters. ``max_ngram`` is measured in UTF-8 bytes of lower-cased text.

    Training uses a seeded sample of about ``examples_per_language`` texts per language, or all texts if
    there are fewer. Landmarks are drawn from this sample, stratified evenly by language. The number of
    languages must not exceed ``landmarks``.
    """

    max_ngram: int = 4
    landmarks: int = 256
    ridge: float = 0.1
    examples_per_language: int = 2000
    seed: int = 1


def _hash_ngrams(texts: pa.Array, max_ngram: int) -> RaggedArray:
    """Return the distinct n-gram hash buckets of each full text."""
    bucket_sets = []
    for text in as_bytes(pc.utf8_lower(texts)):
        text_bytes = np.frombuffer(
            b" " + text.translate(_LETTERS_ONLY) + b" ", np.uint8
        )
        hashes = np.ones(len(text_bytes) + 1, np.uint32)
        buckets = []
        for offset in range(max_ngram):
            hashes = (hashes[:-1] + text_bytes[offset:]) * _HASH_MULTIPLIER
            buckets.append(distinct(hashes >> 32 - _BUCKET_BITS))
        bucket_sets.append(distinct(np.concatenate(buckets)).astype(np.int32))
    return RaggedArray.of(bucket_sets)


def _cosine_kernel(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    return intersection_sizes(left, right) / np.sqrt(np.outer(left.sizes, right.sizes))


class LanguageModel(NamedTuple):
    """A fitted language classifier.

    ``weights`` is the landmark presence matrix times the coefficients, with one row per n-gram bucket.
    Precomputing it lets a batch of texts be scored with one matrix multiplication, at a cost
    independent of the number of landmarks.
    """

    languages: list[str]
    weights: np.ndarray
    max_ngram: int

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return the raw output per text and language: about 1 for a match and about 0 otherwise."""
        features = _hash_ngrams(texts, self.max_ngram)
        return (features @ self.weights) / np.sqrt(features.sizes)[:, None]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        label_indices, (scores, strengths) = np.full(
            len(texts), len(self.languages)
        ), np.zeros((2, len(texts)))
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self.languages:
            outputs = self.outputs(texts.filter(has_letter))
            clipped = np.maximum(outputs, 1e-9)
            label_indices[has_letter], scores[has_letter] = outputs.argmax(
                axis=1
            ), clipped.max(axis=1) / clipped.sum(axis=1)
            strengths[has_letter] = outputs.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        fields = [labels, scores.round(6), strengths.round(6)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "strength"])


def _accumulate_normal_equations(
    batches: Iterable[pa.RecordBatch], landmarks: RaggedArray, languages: list[str]
) -> Iterator:
    """Yield one partition's partial sum of K'[K Y], where K holds kernel values and Y one-hot language labels."""
    sums = np.zeros((len(landmarks.sizes), len(landmarks.sizes) + len(languages)))
    for chunk in chunks(batches, "ngrams"):
        kernel = _cosine_kernel(RaggedArray.from_arrow(chunk["ngrams"]), landmarks)
        targets = np.eye(len(languages))[
            pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
        ]
        sums += kernel.T @ np.hstack([kernel, targets])
    yield pa.record_batch([[sums.tobytes()]], ["sums"])


def fit_language_model(
    labelled_docs: DataFrame, settings: KernelSettings = KernelSettings()
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``, skipping rows with a null language or no letters."""
    examples = labelled_docs.select(
        col("lang").cast("string"), sanitise_text().alias("text")
    )
    examples = examples.filter(isnotnull("lang") & col("text").rlike(LETTER_PATTERN))
    class_counts = dict(examples.groupBy("lang").count().take(settings.landmarks + 1))
    if len(class_counts) > settings.landmarks:
        raise ValueError(
            f"there are more languages than the {settings.landmarks} landmarks"
        )
    languages = sorted(class_counts)
    weights = np.zeros((2**_BUCKET_BITS, len(class_counts)), np.float32)
    if not languages:
        return LanguageModel(languages, weights, settings.max_ngram)

    class_size = create_map(
        *(lit(value) for entry in class_counts.items() for value in entry)
    )[col("lang")]
    hashed_examples = examples.withColumn("draw", xxhash64("text", lit(settings.seed)))
    sample = hashed_examples.filter(
        pmod("draw", class_size) < settings.examples_per_language
    ).dropDuplicates(["lang", "draw"])
    extract_features = partial(_hash_ngrams, max_ngram=settings.max_ngram)
    repartitioned = sample.repartition(_TRAINING_TASKS)
    features = materialize(
        map_chunks(
            repartitioned,
            lambda texts: {"ngrams": extract_features(texts).to_arrow()},
            "ngrams array<int>",
        )
    )

    ranked = top_n_per_group(
        features.select("lang", "draw"), ["lang"], ["draw"], settings.landmarks
    )
    landmark_rows = features.join(
        ranked.orderBy("place", "lang").limit(settings.landmarks),
        ["lang", "draw"],
        "left_semi",
    )
    landmarks = RaggedArray.from_arrow(
        landmark_rows.toArrow().sort_by("draw")["ngrams"]
    )
    accumulate_partition = partial(
        _accumulate_normal_equations, landmarks=landmarks, languages=languages
    )
    partial_sums = (
        features.coalesce(_TRAINING_TASKS)
        .mapInArrow(accumulate_partition, "sums binary")
        .collect()
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        len(landmarks.sizes), -1
    )
    gram, moments = np.hsplit(sums, [len(landmarks.sizes)])
    coefficients = np.linalg.lstsq(
        gram + settings.ridge * _cosine_kernel(landmarks, landmarks),
        moments,
        rcond=1e-12,
    )[0]
    np.add.at(
        weights,
        landmarks.values,
        (coefficients / np.sqrt(landmarks.sizes)[:, None])[landmarks.owners],
    )
    return LanguageModel(languages, weights, settings.max_ngram)


def predict_language(model: LanguageModel, column: str = "text") -> Column:
    """Return a struct column with the predicted language (``lang_pred``), its ``score`` and its ``strength``.

    The score is the language's fraction (0 to 1) of the sum of positive outputs. The strength is its raw
    output: about 1 for text in that language, and near 0 for text unlike any of the training data.
    Texts are scored in full. The result is ``und`` with zero score and strength if the text is null or has
    no letters, or if the model has no languages. Ties are broken by language name in ascending order.
    """

    def predict(texts: pa.Array) -> pa.Array:
        text_chunks = chunks(pa.table([texts], ["text"]).to_batches(), "text")
        return pa.concat_arrays([model.predict(chunk["text"]) for chunk in text_chunks])

    return arrow_udf(
        predict, "struct<lang_pred: string, score: double, strength: double>"
    )(sanitise_text(column))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` with the ``lang_pred`` and ``score`` from ``predict_language``.

    Duplicate rows and null ids are scored as usual. Other columns are ignored, and empty input produces empty output.
    """
    predictions = docs.select("doc_id", predict_language(model).alias("language"))
    return predictions.select("doc_id", "language.lang_pred", "language.score")


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    min_strength: float = 0.15,
) -> DataFrame:
    """Keep rows whose prediction exceeds both ``min_score`` and ``min_strength``, preserving all columns.

    Rows predicted as ``und`` are dropped. The score discriminates between trained languages but stays high
    when all outputs are near 0, as happens for an unseen script. An unseen language that shares many
    n-grams with a trained one may pass both thresholds.
    """
    prediction = predict_language(model)
    return docs.filter(
        (prediction["score"] > min_score) & (prediction["strength"] > min_strength)
    )
