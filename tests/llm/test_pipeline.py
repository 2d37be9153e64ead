from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up import random_text, table
from tillhouse.llm import corpus
from tillhouse.llm.sentence_pieces import PieceModel, decode_documents

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
ALPHABETS = {"aa": "abcdefg", "bb": "mnopqrs"}

# Synthetic rows: a very long text, tied exact duplicates, a near-duplicate, nulls in each column and blank texts.
_SHORT_TEXT = random_text("short", 200, ALPHABETS["bb"])
EDGE_CASE_ROWS = [
    (1, random_text("long", 100_000, ALPHABETS["aa"]), "aa", None),
    *[(2, _SHORT_TEXT, "bb", None)] * 2,
    (3, _SHORT_TEXT, None, None),
    (4, f"{_SHORT_TEXT} mno", "bb", None),
    (5, None, None, None),
    (6, "", "aa", "silent"),
    (7, " \n", "aa", "silent"),
    (None, random_text("no id", 50, ALPHABETS["aa"]), "aa", None),
]
EXPECTED_EDGE_CASE_IDS = {
    "language_id": [1, 2, 2, 3, 4, None],
    "exact_dedup": [1, 2, 4, 7],
    "near_dedup": [1, 2, 5, 6, 7],
    "source_mixing": [1, 2, 3, 4],
}


def test_each_stage_receives_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_rows = [
        (
            doc_id,
            random_text(doc_id, 200, ALPHABETS[lang]),
            lang,
            "large" if doc_id < 50 else None,
        )
        for doc_id, lang in enumerate([*ALPHABETS] * 30)
    ]
    text = clean_rows[0][1]
    no_language_rows = [
        (100, None, None, None),
        (101, "", "aa", "large"),
        (102, "12 34", "aa", "large"),
    ]
    duplicate_rows = [
        (103, text, "aa", "large"),
        (104, f"{text} abc", None, "large"),
        (None, text, "aa", None),
        clean_rows[1],
    ]
    docs = table(
        spark, [*clean_rows, *no_language_rows, *duplicate_rows], DOCUMENTS_SCHEMA
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    stage_inputs = {}

    def wrap_stage(name, stage):
        def record_and_run(spark, input_df, data_dir):
            assert input_df.dtypes == docs.dtypes
            stage_inputs[name] = Counter(row.doc_id for row in input_df.collect())
            return stage(spark, input_df, data_dir)

        return name, record_and_run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))

    assert stage_inputs["exact_dedup"] == Counter(
        row[0] for row in clean_rows + duplicate_rows
    )
    assert stage_inputs["near_dedup"] == Counter([*range(60), 104])
    assert stage_inputs["source_mixing"] == Counter(range(60))
    # The small source has 2/3 of the weight but is capped at three epochs; the large source fills the other half.
    sample_counts = stage_inputs["sentencepiece"]
    assert sorted(sample_counts[doc_id] for doc_id in range(50)) == [0] * 20 + [1] * 30
    assert [sample_counts[doc_id] for doc_id in range(50, 60)] == [3] * 10
    decoded = decode_documents(tokens_df, PieceModel.load()).collect()
    assert Counter(map(tuple, decoded)) == {
        clean_rows[doc_id][:2]: count for doc_id, count in sample_counts.items()
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, table(spark, [], DOCUMENTS_SCHEMA), ""
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", EXPECTED_EDGE_CASE_IDS)
def test_stage_preserves_schema_and_edge_case_values_without_broadcast(
    spark, name, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)
    edge_case_columns = (
        "map('a', 1) AS `a.b`",
        "struct(0 AS doc_id) AS keyed",
        "struct(0 AS doc_id) AS shared",
        "0 AS taken",
    )
    docs = table(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).selectExpr(
        "*", *edge_case_columns
    )
    input_by_id = {row.doc_id: row for row in docs.collect()}
    output_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    output_rows = output_df.collect()
    assert output_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in output_rows) == Counter(
        EXPECTED_EDGE_CASE_IDS[name]
    )
    assert all(row == input_by_id[row.doc_id] for row in output_rows)


def test_near_dedup_stage_does_not_broadcast_tree_members(
    spark, tmp_path, broadcast_joins
):
    rows = [
        (doc_id, random_text(doc_id // 2, 100 + doc_id % 2), "aa", None)
        for doc_id in range(20)
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    deduped_df = corpus_pipeline.keep_one_near_copy(
        spark, corpus.read_table(spark, tmp_path, "documents"), ""
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(0, 20, 2))
    assert broadcast_joins and not [
        join for join in broadcast_joins if "node" in join or "set_digest" in join
    ]


def test_tokenization_stage_round_trips_edge_case_rows(spark):
    tokens_df = corpus_pipeline.encode_to_tokens(
        spark, table(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA), ""
    )
    decoded = decode_documents(tokens_df, PieceModel.load()).collect()
    assert Counter(map(tuple, decoded)) == Counter(
        (doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS
    )
