"""Multi-label toxicity classification with a chain of linear classifiers.

Based on Read, Pfahringer, Holmes and Frank, "Classifier Chains for Multi-label Classification" (2011).
Each category has a logistic regression on the words of a text and on the probabilities of the
preceding categories. Training uses out-of-fold predictions for those probabilities, so later
classifiers learn how reliable earlier ones are on unseen data. Scoring requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, lit, when, xxhash64

from tillhouse.llm.arrays import RaggedArray, as_bytes, hash_strings, split_words
from tillhouse.llm.batches import Columns, map_chunks
from tillhouse.llm.corpus import sanitise_text
from tillhouse.llm.logistic import fit_logistic, sigmoid

# English keywords that suggest which category a toxic text belongs to.
SEED_WORDS = {
    "insult": [
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ],
    "contempt": [
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ],
    "threat": ["destroy", "die", "hurt", "kill", "murder", "shoot", "stab", "strangle"],
}

_BUCKETS = 2**22
_STEM_LENGTHS = (3, 4, 5)
_PUNCTUATION_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class ChainSettings:
    """Settings for fitting the chain on a seeded sample of at most ``max_examples`` labelled rows.

    Each classifier uses the ``max_features`` words and stems most predictive of its category, with an L2
    ``penalty``. Earlier categories' probabilities come from cross-validation with ``folds`` folds.
    """

    max_examples: int = 10_000
    max_features: int = 2000
    penalty: float = 0.3
    folds: int = 3
    seed: int = 1


def _extract_features(texts: pa.Array) -> RaggedArray:
    """Hash all of each text's lowercased words and their stems into buckets. Stems cover unseen inflections."""
    cleaned_texts = [
        text.translate(_PUNCTUATION_TO_SPACES)
        for text in as_bytes(pc.utf8_lower(texts))
    ]
    words, vocabulary = split_words(pa.array(cleaned_texts, pa.large_string()))
    words = RaggedArray.of_distinct(words.owners, words.values, len(texts))
    buckets = [hash_strings(vocabulary)[words.values]]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        buckets.append(
            (hash_strings(stems.dictionary) + length)[stems.indices.to_numpy()][
                words.values
            ]
        )
    values = (np.concatenate(buckets) % _BUCKETS).astype(np.int64)
    return RaggedArray.of_distinct(
        np.tile(words.owners, len(buckets)), values, len(texts)
    )


class CategoryClassifier(NamedTuple):
    """One category's model. ``context`` holds the intercept, then the weights of earlier categories' probabilities."""

    buckets: np.ndarray
    weights: np.ndarray
    context: np.ndarray

    def predict(self, features: RaggedArray, context: np.ndarray) -> np.ndarray:
        return sigmoid(
            _select_features(features, self.buckets) @ self.weights
            + context @ self.context
        )


class ClassifierChain(NamedTuple):
    """Classifiers keyed by category, in the order in which they are applied."""

    links: dict[str, CategoryClassifier]

    def predict(self, texts: pa.Array) -> Columns:
        features, context = _extract_features(texts), np.ones((len(texts), 1))
        for classifier in self.links.values():
            context = np.column_stack([context, classifier.predict(features, context)])
        return {
            f"p_{category}": context[:, idx].round(6)
            for idx, category in enumerate(self.links, 1)
        }


def _select_features(features: RaggedArray, buckets: np.ndarray) -> RaggedArray:
    """Filter features to the sorted ``buckets`` and reindex them by their position in that array."""
    is_selected = np.zeros(_BUCKETS, bool)
    is_selected[buckets] = True
    indices = np.flatnonzero(is_selected[features.values])
    return RaggedArray(
        np.searchsorted(buckets, features.values[indices]),
        np.searchsorted(indices, features.offsets),
    )


class TrainingFolds:
    """Training features split into folds. Bucket counts are computed once per fold and reused by every fit."""

    def __init__(
        self, features: RaggedArray, folds: np.ndarray, settings: ChainSettings
    ):
        self.features = features
        self.folds = folds
        self.settings = settings
        self._fold_counts = [
            self._counts(folds == fold) for fold in range(settings.folds)
        ]

    def _values(self, row_mask: np.ndarray) -> np.ndarray:
        return self.features.keep_lists(row_mask).values

    def _counts(self, row_mask: np.ndarray) -> np.ndarray:
        return np.bincount(self._values(row_mask), minlength=_BUCKETS).astype(np.int32)

    def _telling_buckets(
        self, labels: np.ndarray, holdout_fold: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top buckets that are confidently over twice as frequent in positives, and log-ratio lower bounds."""
        train_mask = self.folds != holdout_fold
        sizes = self.features.sizes
        positive = train_mask & (labels > 0)
        unlabelled = train_mask & np.isnan(labels)
        buckets, n_pos = np.unique(self._values(positive), return_counts=True)
        n_neg = (
            sum(
                counts[buckets]
                for fold, counts in enumerate(self._fold_counts)
                if fold != holdout_fold
            )
            - n_pos
        )
        if unlabelled.any():
            n_neg -= self._counts(unlabelled)[buckets]
        # Smooth with one pseudocount, split in proportion to class size, to keep the ratios of rare words finite.
        prior = (sizes[positive].sum() + 1) / (
            sizes[train_mask & ~unlabelled].sum() + 2
        )
        log_ratio = np.log((n_pos + prior) / prior) - np.log(
            (n_neg + 1 - prior) / (1 - prior)
        )
        lower_bounds = log_ratio - 4 / np.sqrt(n_pos)
        candidates = np.flatnonzero(lower_bounds > np.log(2))
        top = np.sort(
            candidates[
                np.argsort(-lower_bounds[candidates], kind="stable")[
                    : self.settings.max_features
                ]
            ]
        )
        return buckets[top], lower_bounds[top]

    def fit(
        self, context: np.ndarray, labels: np.ndarray, holdout_fold: int | None = None
    ) -> CategoryClassifier:
        """Fit one category on labelled rows outside ``holdout_fold``. More predictive features are penalised less."""
        buckets, lower_bounds = self._telling_buckets(labels, holdout_fold)
        penalties = self.settings.penalty / np.concatenate(
            [lower_bounds**2, [100.0], np.ones(context.shape[1] - 1)]
        )
        train_mask = (self.folds != holdout_fold) & ~np.isnan(labels)
        features = _select_features(self.features, buckets).keep_lists(train_mask)
        weights = fit_logistic(
            features, context[train_mask], labels[train_mask] > 0, penalties
        )
        return CategoryClassifier(buckets, *np.split(weights, [len(buckets)]))

    def out_of_fold(self, context: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Predict each example's probability with a model fitted on the other folds."""
        classifiers = [
            self.fit(context, labels, fold) for fold in range(self.settings.folds)
        ]
        return np.choose(
            self.folds,
            [classifier.predict(self.features, context) for classifier in classifiers],
        )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, settings: ChainSettings = ChainSettings()
) -> DataFrame:
    """Take a seeded sample of at most ``max_examples`` rows of ``labels`` and join their ``text`` on ``doc_id``."""
    labels = labels.drop("text").distinct()
    sample = labels.orderBy(
        xxhash64("doc_id", lit(settings.seed)), *labels.columns
    ).limit(settings.max_examples)
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")


def with_weak_labels(
    examples: DataFrame,
    label_col: str = "toxic",
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
) -> DataFrame:
    """Derive weak labels from an overall label: a toxic text gets every category whose seed words it contains."""
    weak_labels = {}
    for category, words in seed_words.items():
        has_seed_word = sanitise_text().rlike(
            rf"(?iU)\b({'|'.join(map(re.escape, words))})\b"
        )
        weak_labels[category] = when(
            col(label_col) > 0, has_seed_word.cast("int")
        ).otherwise(col(label_col))
    return examples.withColumns(weak_labels)


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit a chain on ``text`` and one 0/1 column per category. A null label excludes the row from that classifier.

    Features are extracted on the executors, and only the sample's features are collected. Identical
    texts share a fold. A category without positive examples gets a probability near 0.
    """
    labels = array(*(col(category).cast("double") for category in categories))
    inputs = examples.select(labels.alias("labels"), sanitise_text().alias("text"))
    inputs = inputs.withColumn("draw", xxhash64("text", lit(settings.seed)))
    features = map_chunks(
        inputs,
        lambda texts: {"features": _extract_features(texts).to_arrow()},
        "features array<int>",
    )
    sample = features.orderBy("draw", "labels").limit(settings.max_examples).toArrow()

    training = TrainingFolds(
        RaggedArray.from_arrow(sample["features"]),
        sample["draw"].to_numpy() % settings.folds,
        settings,
    )
    targets = (
        pc.list_flatten(sample["labels"])
        .to_numpy()
        .reshape(len(sample), len(categories))
    )
    context = np.ones((len(sample), 1))
    classifiers = {}
    for category, target in zip(categories, targets.T):
        classifiers[category] = training.fit(context, target)
        if len(classifiers) < len(categories):
            context = np.column_stack([context, training.out_of_fold(context, target)])
    return ClassifierChain(classifiers)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``toxic`` and each category's probability as ``p_<category>``.

    A row is ``toxic`` if the probability of the chain's last category exceeds ``threshold``. Texts are scored
    in full; null or empty text scores the same as text with no selected features. Duplicate rows and null
    ids are scored as usual, other columns are ignored, and empty input produces empty output.
    """
    prob_cols = [f"p_{category}" for category in chain.links]
    texts = docs.select("doc_id", sanitise_text().alias("text"))
    scored = map_chunks(
        texts, chain.predict, ", ".join(f"`{name}` double" for name in prob_cols)
    )
    return scored.select(
        "doc_id", (col(prob_cols[-1]) > threshold).alias("toxic"), *prob_cols
    )
