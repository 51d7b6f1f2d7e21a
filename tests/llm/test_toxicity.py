"""Test the toxicity model's gradients, predictions and per-language thresholds."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, random_text
from tests.support import get_executed_plan
from tiermart.llm import convnet, queries
from tiermart.llm.toxicity import (
    calibrate_thresholds,
    classify_toxicity,
    train_toxicity_model,
    filter_toxic_docs,
)
from tiermart.operators.frames import create_local_df

# "grumpkin" is an insult made up for the tests.
TRAINING_EXAMPLES = [
    (1000 + n, random_text(n, 60) + " grumpkin" * (n % 4 == 0), n % 4 == 0)
    for n in range(160)
]


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


def fit_convnet(texts: list[str], labels: list[int]) -> convnet.ConvNet:
    hashed = convnet.HashedTexts.of(pa.array(texts))
    return convnet.train(
        np.split(hashed.buckets, hashed.offsets[1:-1]), np.array(labels, int)
    )


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(convnet, "STEPS", 2)
    _, texts, labels = zip(*TRAINING_EXAMPLES[:12])
    model, labels = fit_convnet(texts, labels), np.array(labels)
    model.embeddings, model.filters = model.embeddings.astype(
        float
    ), model.filters.astype(float)
    hashed = convnet.HashedTexts.of(pa.array(texts))
    dense_grads, row_indices, row_grads = model.gradients(
        model.embedding_rows(hashed.buckets), hashed.offsets, labels
    )
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)

    def compute_loss() -> float:
        (scores,) = model.score(pa.array(texts))
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for param, gradient in zip(
        [*model.dense, model.embeddings], [*dense_grads, embedding_grads]
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), param.shape)
        baseline_loss = compute_loss()
        param[index] += 1e-6
        assert (compute_loss() - baseline_loss) / 1e-6 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_detects_insult_at_end_of_long_text_and_in_unseen_form():
    model = fit_convnet(*list(zip(*TRAINING_EXAMPLES))[1:])
    texts = [
        random_text(1, 100_000),
        random_text(1, 100_000) + " GRUMPKIN!",
        "",
        "such grumpkins",
        "ta",
    ]
    (scores,) = model.score(pa.array(texts))
    assert (scores >= 0.3).tolist() == [False, True, False, True, False]
    assert scores == pytest.approx(
        [model.score(pa.array([text]))[0][0] for text in texts], abs=1e-6
    )


def test_model_serialization_preserves_scores():
    _, texts, labels = zip(*TRAINING_EXAMPLES)
    model = fit_convnet(texts, labels)
    restored = convnet.ConvNet.from_bytes(model.to_bytes())
    assert np.array_equal(restored.score(pa.array(texts)), model.score(pa.array(texts)))


def test_training_does_not_depend_on_row_order(spark):
    labels_df = make_labels_df(
        spark, [(doc_id, int(toxic)) for doc_id, _, toxic in TRAINING_EXAMPLES]
    )
    forward_model, reversed_model = (
        train_toxicity_model(
            make_documents_df(spark, [row[:2] for row in rows]), labels_df
        )
        for rows in (TRAINING_EXAMPLES, TRAINING_EXAMPLES[::-1])
    )
    assert np.array_equal(forward_model.embeddings, reversed_model.embeddings)


def test_classifies_and_filters_edge_case_rows(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS).union(
        make_documents_df(spark, [row[:2] for row in TRAINING_EXAMPLES], "xx")
    )
    label_rows = [(doc_id, int(toxic)) for doc_id, _, toxic in TRAINING_EXAMPLES]
    label_rows += [
        (1, 0),
        (9, 0),
        (9, 0),
        (4, None),
        (None, 1),
        (6, 7),
        (1000, 0),
        (555, 1),
    ]
    rows = classify_toxicity(docs_df, make_labels_df(spark, label_rows)).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + len(TRAINING_EXAMPLES) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.doc_id for row in rows if row.rejected} == {
        row[0] for row in TRAINING_EXAMPLES if row[2]
    }

    filtered_df = filter_toxic_docs(docs_df, make_labels_df(spark, label_rows))
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    expected = [(row.doc_id,) for row in rows if not row.rejected]
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(expected)


def test_nothing_is_rejected_without_toxic_examples(spark, odd_docs, no_docs):
    assert (
        classify_toxicity(odd_docs, make_labels_df(spark, []))
        .filter("rejected")
        .collect()
        == []
    )
    assert classify_toxicity(no_docs, make_labels_df(spark, [(1, 1)])).collect() == []


def test_training_sample_respects_max_words(spark):
    docs_df = make_documents_df(
        spark, [(1, "grumpkin " * 500), (2, random_text(2, 50))]
    )
    model = train_toxicity_model(
        docs_df, make_labels_df(spark, [(1, 1), (2, 0)]), max_words=100
    )
    assert model.score(pa.array(["grumpkin"]))[0] < 0.3


def test_per_language_thresholds_separate_classes(spark):
    scores = {
        "shy": (0.02, 0.15),
        "loud": (0.6, 0.9),
        "plain": (0.1, 0.8),
        None: (0.7, 0.8),
    }
    rows = [
        (lang, class_scores[label], label)
        for lang, class_scores in scores.items()
        for label in (0, 1)
    ] * 20
    rows.append(("rare", 0.9, 0))
    scored_df = create_local_df(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, lang string, score double, label int",
    )
    thresholds = dict(calibrate_thresholds(scored_df, scored_df).collect())
    assert thresholds == {"shy": 0.15, "loud": 0.61, "plain": 0.3, "rare": 0.3}


def test_held_out_accuracy(spark, large_dir):
    predictions_df = queries.toxicity(spark, large_dir).filter("held_out")
    rows = predictions_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    ).collect()
    for prediction_col in ("predicted", "rejected"):
        assert np.mean([row[prediction_col] for row in rows if row.toxic]) >= 0.93
        assert np.mean([row[prediction_col] for row in rows if not row.toxic]) <= 0.01
