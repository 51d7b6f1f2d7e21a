"""Test cross-parsing against substring search, and language ID accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text
from tiermart.llm import language, queries
from tiermart.llm.language import (
    CrossParser,
    identify_language,
    segment_texts,
    train_language_model,
)


def count_greedy_phrases(text: bytes, reference: bytes) -> int:
    n_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        n_phrases, start = n_phrases + 1, end
    return n_phrases


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=80), st.text("abcd", min_size=1, max_size=40)
)
def test_phrase_counts_match_greedy_longest_match_parsing(reference, text):
    segments, _, _ = segment_texts(pa.array([text * 9]))
    expected = [
        count_greedy_phrases(segment.tobytes().rstrip(b"\0"), reference.encode())
        for segment in segments
    ]
    assert CrossParser.of(reference.encode()).phrases(segments.T).tolist() == expected


def test_segments_cover_entire_normalized_text():
    segments, offsets, lengths = segment_texts(pa.array(["Éa,  12 B ", "", " x" * 300]))
    assert offsets.tolist() == [0, 1, 1, 4] and lengths.tolist() == [6, 0, 600]
    assert segments[segments > 0].tobytes().decode() == "éa b " + " x" * 300


@pytest.fixture(scope="module")
def model(spark):
    latin_df = make_documents_df(
        spark, [(n, random_text(n, 80)) for n in range(20)] + [(None, None)], "one"
    )
    cyrillic_df = make_documents_df(
        spark, [(n, random_text(n, 80, "жу ла ми ст ов")) for n in range(5)], "two"
    )
    return train_language_model(
        latin_df.union(cyrillic_df).union(make_documents_df(spark, [(0, "unlabelled")]))
    )


def test_prediction_uses_entire_text(spark, model):
    text = random_text(1, 3000) + " " + random_text(2, 30_000, "жу ла ми ст ов")
    assert (
        identify_language(make_documents_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "two"
    )


def test_handles_edge_case_rows(odd_docs, no_docs, model):
    rows = identify_language(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.lang_pred in ("one", "two")
                and 0.5 <= row.score <= 1
                and row.entropy > 0
            )
        else:
            assert (row.lang_pred, row.score, row.entropy) == ("und", 0, None)
    assert identify_language(no_docs, model).collect() == []


def test_predicts_undetermined_without_training_labels(odd_docs):
    predictions_df = identify_language(odd_docs, train_language_model(odd_docs))
    assert predictions_df.select("lang_pred", "score").distinct().collect() == [
        ("und", 0)
    ]


def test_learns_language_when_all_training_texts_are_duplicates(spark):
    duplicates_df = make_documents_df(
        spark, [(doc_id, "the same again") for doc_id in range(500)], "one"
    )
    assert list(
        train_language_model(duplicates_df, documents_per_language=2).parsers
    ) == ["one"]


def test_breaks_ties_by_first_language_name():
    parser = CrossParser.of(b"same text")
    predictions, scores, _ = language.LanguageModel({"a": parser, "b": parser}).predict(
        pa.array(["me"])
    )
    assert (predictions[0], scores[0]) == ("a", 0.5)


def test_held_out_accuracy(spark, small_dir):
    labels_df = queries.read_table(spark, small_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.language_id(spark, small_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        len(rows) > 150 and np.mean([row.lang == row.lang_pred for row in rows]) >= 0.97
    )
