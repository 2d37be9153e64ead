import os

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id, random_text, table
from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.corpus import read_table
from tillhouse.llm.logistic import fit_logistic, sigmoid
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import (
    SEED_WORDS,
    ChainSettings,
    TrainingFolds,
    fit_chain,
    sample_labelled_examples,
    score_toxicity,
    with_weak_labels,
)

LABELLED_SCHEMA = "text string, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]
# The synthetic toxic words contain letters outside the harmless alphabet, so they can't occur by chance.
INSULT = "zorpwit"
THREAT = "quxvoy"
HARMLESS = "abcdefghijklmn"


@pytest.fixture(scope="module")
def chain(spark):
    rows = [(None, 0, 0, 0), ("unlabelled", None, None, None)]
    for i in range(300):
        insult, threat = int(i % 5 == 0), int(i % 7 == 0)
        text = f"{random_text(i, 30, HARMLESS)} {INSULT * insult} {THREAT * threat}"
        rows.append((text, insult, threat, insult | threat))
    return fit_chain(table(spark, rows + rows[:10], LABELLED_SCHEMA), CATEGORIES)


def test_detects_each_category_anywhere_in_text(spark, chain):
    texts = [
        f"{random_text('long', 200_000, HARMLESS)} {INSULT.upper()}!",
        f"({THREAT})",
        random_text("new", 5000, HARMLESS),
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (1, texts[1]), (None, "abc")]
    scores = score_toxicity(table(spark, rows), chain).collect()
    assert len(scores) == len(rows)
    assert sorted(row.doc_id for row in scores if row.toxic) == [0, 1, 1]
    assert {row.doc_id for row in scores if row.p_insult > 0.5} == {0}
    assert {row.doc_id for row in scores if row.p_threat > 0.5} == {1}


def test_chained_classifiers_use_earlier_probabilities(chain):
    assert [len(link.context) for link in chain.links.values()] == [1, 2, 3]
    texts = pa.array([INSULT])
    first_link = chain.links["insult"]
    ablated_chain = chain._replace(
        links={
            **chain.links,
            "insult": first_link._replace(weights=first_link.weights * 0),
        }
    )
    assert ablated_chain.predict(texts)["p_toxic"] < chain.predict(texts)["p_toxic"]


def test_out_of_fold_predictions_have_no_label_leakage():
    features = RaggedArray.of([np.array([i % 4], np.int32) for i in range(120)])
    labels = (np.arange(120) % 4 == 0) * 1.0
    folds = np.arange(120) % 3
    context = np.ones((120, 1))
    training_folds = TrainingFolds(features, folds, ChainSettings())
    before = training_folds.out_of_fold(context, labels)
    after = training_folds.out_of_fold(
        context, np.where(folds == 0, 1 - labels, labels)
    )
    assert (before == after).tolist() == (folds == 0).tolist()


def test_logistic_fit_converges_to_optimum():
    rng = np.random.default_rng(0)
    sparse = rng.random((200, 8)) < 0.2
    dense = rng.random((200, 2))
    labels = rng.random(200) < 0.3
    weights = fit_logistic(
        RaggedArray.of([np.flatnonzero(row) for row in sparse]),
        dense,
        labels,
        np.full(10, 0.5),
    )
    design_matrix = np.hstack([sparse, dense])
    assert design_matrix.T @ (
        sigmoid(design_matrix @ weights) - labels
    ) + 0.5 * weights == pytest.approx(0, abs=1e-3)


def test_empty_training_set_predicts_non_toxic(spark):
    chain = fit_chain(table(spark, [], LABELLED_SCHEMA), CATEGORIES)
    assert score_toxicity(table(spark, []), chain).collect() == []
    assert not score_toxicity(table(spark, [(1, INSULT)]), chain).first().toxic


def test_holdout_recall_and_false_positive_rate_meet_thresholds(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    examples = with_weak_labels(
        sample_labelled_examples(docs, labels.filter("doc_id % 4 != 0"))
    )
    scores = score_toxicity(docs, fit_chain(examples, [*SEED_WORDS, "toxic"]))
    holdout = scores.join(
        labels.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic AS truth"), "doc_id"
    ).collect()
    assert np.mean([row.toxic for row in holdout if row.truth]) >= 0.8
    assert np.mean([row.toxic for row in holdout if not row.truth]) <= 0.01


def test_query_scores_every_document_deterministically(spark, sample_dir):
    scores = collect_by_id(toxicity_scores(spark, sample_dir))
    assert len(scores) == read_table(spark, sample_dir, "documents").count()
    assert scores == collect_by_id(toxicity_scores(spark, sample_dir))
