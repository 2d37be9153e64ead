import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import query
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id, random_text, table
from tillhouse.llm.language_id import (
    KernelSettings,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tillhouse.llm.queries import document_languages

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Three synthetic languages, each defined by its alphabet.
ALPHABETS = {"aa": "abcdefg", "bb": "efghijk", "cc": "абвгдеж"}
EXAMPLES = [
    (doc_id, random_text(doc_id, 8, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for doc_id in range(12)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(90, None, "dd"), (91, "123", "dd"), (92, "unlabelled", None)]
    return fit_language_model(
        table(spark, [*EXAMPLES, *EXAMPLES[:5], *invalid_examples], LABELLED_SCHEMA)
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(model):
    def compute_kernel(left: list[str], right: list[str]) -> np.ndarray:
        padded = {text: f" {text} ".encode() for text in (*left, *right)}
        ngrams = {
            text: {
                data[start : start + n]
                for n in range(1, 5)
                for start in range(len(data) - n + 1)
            }
            for text, data in padded.items()
        }
        return np.array(
            [
                [
                    len(ngrams[a] & ngrams[b])
                    / (len(ngrams[a]) * len(ngrams[b])) ** 0.5
                    for b in right
                ]
                for a in left
            ]
        )

    train_texts = [text for _, text, _ in EXAMPLES]
    test_texts = [random_text("new", 20, alphabet) for alphabet in ALPHABETS.values()]
    targets = np.array(
        [[lang == label for label in ALPHABETS] for *_, lang in EXAMPLES], float
    )
    coefficients = np.linalg.solve(
        compute_kernel(train_texts, train_texts)
        + KernelSettings().ridge * np.eye(len(train_texts)),
        targets,
    )
    assert model.outputs(pa.array(test_texts)) == pytest.approx(
        compute_kernel(test_texts, train_texts) @ coefficients, abs=0.01
    )


def test_classifies_edge_case_rows_as_known_language_or_undetermined(spark, model):
    digits_then_letters = (
        "1 " * 600_000 + random_text("end", 30, ALPHABETS["cc"]).upper()
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, digits_then_letters]),
        (3, "one"),
        (None, "abc"),
    ]
    docs = table(spark, rows)
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(char.isalpha() for char in dict(rows)[row.doc_id] or ""):
            assert row.lang_pred in ALPHABETS and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert [
        row.lang_pred for row in predictions if row.doc_id == len(EDGE_CASE_TEXTS)
    ] == ["cc"]

    filtered_df = drop_unidentified(docs, model)
    assert filtered_df.columns == docs.columns
    unseen_script_ids = {EDGE_CASE_TEXTS.index("😀 ß İ 漢字")}
    assert {row.doc_id for row in filtered_df.collect()} == {
        row.doc_id for row in predictions if row.score > 0.4
    } - unseen_script_ids


@pytest.mark.parametrize(
    "learnt", [["en"], ["de", "en"], ["de", "en", "es", "fr"]], ids=len
)
def test_drops_unseen_scripts_and_keeps_clean_and_very_long_texts(
    spark, larger_dir, learnt
):
    clean_rows = [
        row
        for row in query(larger_dir, "SELECT doc_id, text, lang FROM documents")
        if row[2] in learnt
    ]
    long_row = (
        -1,
        "\n".join(text for _, text, lang in clean_rows if lang == "en")[:300_000],
        None,
    )
    # Synthetic texts in Cyrillic, Greek and Han scripts.
    script_cases = product(
        ["абвгдежзиклмн", "αβγδεζηθικλμν", "漢字文書語言天地人山川"], [3, 30, 3000]
    )
    unseen_script_rows = [
        (-i, random_text(i, n_words, alphabet), None)
        for i, (alphabet, n_words) in enumerate(script_cases, 2)
    ]
    docs = table(spark, [*clean_rows, long_row, *unseen_script_rows], LABELLED_SCHEMA)
    model = fit_language_model(docs)
    filtered_df = drop_unidentified(docs, model)
    assert set(collect_by_id(filtered_df.select("doc_id"))) == {
        row[0] for row in [*clean_rows, long_row]
    }
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("predict(")
        == 1
    )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert [
        tuple(row)
        for row in identify_languages(table(spark, [(1, "text")]), model).collect()
    ] == [(1, "und", 0)]


def test_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="more languages"):
        fit_language_model(
            table(spark, EXAMPLES, LABELLED_SCHEMA), KernelSettings(landmarks=2)
        )


def test_query_is_accurate_on_held_out_documents(spark, larger_dir):
    labels = dict(query(larger_dir, "SELECT doc_id, lang FROM documents"))
    predictions = collect_by_id(document_languages(spark, larger_dir))
    assert {doc_id: row.held_out for doc_id, row in predictions.items()} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == labels[doc_id]
                for doc_id, row in predictions.items()
                if row.held_out
            ]
        )
        >= 0.98
    )
