import os
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import query
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id, random_text, table
from tillhouse.llm.queries import document_tokens
from tillhouse.llm.sentence_pieces import (
    DEFAULT_MODEL,
    SPACE_MARKER,
    PieceModel,
    decode_documents,
    encode_documents,
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@settings(deadline=None, max_examples=200, derandomize=True)
@given(
    st.lists(
        st.text() | st.text(f"theins -=\r\n{SPACE_MARKER}", max_size=80),
        min_size=1,
        max_size=6,
    )
)
def test_token_ids_match_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts, pa.string())).to_pylist() == library.encode(
        texts
    )


def test_segmentation_maximizes_total_score_without_merge_order(library):
    model = PieceModel(library, follow_merges=False)

    @cache
    def best_score(word: str) -> float:
        split_points = [
            end for end in range(1, len(word) + 1) if word[:end] in model.scores
        ]
        return max(
            (model.scores[word[:end]] + best_score(word[end:]) for end in split_points),
            default=0.0,
        )

    words = sorted({f" {word}" for word in random_text(1, 300, "theinsa").split()})
    for word, ids in zip(words, model.segment(words).to_arrow().to_pylist()):
        assert library.decode(ids) == word.strip()
        assert sum(map(library.get_score, ids)) == pytest.approx(best_score(word))


def test_each_trie_node_is_scored_once(library, monkeypatch):
    model, scored_chars = PieceModel(library), []
    original_extend = model._extend
    monkeypatch.setattr(
        model,
        "_extend",
        lambda path, char: scored_chars.append(char) or original_extend(path, char),
    )
    model.segment([" inter", " internal", " internet", " into"])
    assert "".join(scored_chars) == " inter" + "nal" + "et" + "o"


def test_encodes_and_decodes_edge_case_rows(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s> <unk> <0x41>",
        " " * 40,
        "ab" * 50_000,
        random_text("long", 30_000),
        f"a{SPACE_MARKER}b",
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    encoded = encode_documents(table(spark, rows), model)
    expected = [
        (doc_id, library.encode(text or ""), SPACE_MARKER not in (text or ""))
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, encoded.collect()), key=str) == sorted(
        ((doc_id, len(ids), ids, round_trip) for doc_id, ids, round_trip in expected),
        key=str,
    )
    decoded = dict(decode_documents(encoded, model).collect())
    assert decoded == {
        doc_id: (text or "").replace(SPACE_MARKER, " ") for doc_id, text in rows
    }


def test_decodes_null_special_and_invalid_token_ids(spark, model, library):
    word_ids = library.encode("word")
    unknown_text = library.decode([0]).lstrip()
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [-1],
        [10**6],
        [None],
        [library.piece_to_id("<0xFF>")],
    ]
    encoded = table(spark, enumerate(id_lists), "doc_id long, token_ids array<int>")
    decoded = dict(decode_documents(encoded, model).collect())
    assert decoded == dict(
        enumerate([None, "", "word", unknown_text, unknown_text, unknown_text, "�"])
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_documents(encode_documents(table(spark, []), model), model).collect()
        == []
    )


def test_query_matches_sentencepiece_for_every_document(spark, sample_dir, library):
    actual = collect_by_id(document_tokens(spark, sample_dir))
    rows = query(sample_dir, "SELECT doc_id, text FROM documents")
    expected = {doc_id: library.encode(text) for doc_id, text in rows}
    assert {
        doc_id: row.token_ids for doc_id, row in actual.items() if row.round_trip
    } == expected
