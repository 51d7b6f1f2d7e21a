"""Test that each pipeline stage removes exactly the rows injected for it."""

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows, random_text
from tests.llm.test_toxicity import TRAINING_EXAMPLES
from tiermart.operators.frames import create_local_df
from tiermart.storage.scratch import materialize

BENCHMARK_QUESTION = random_text(7000, 30)
INJECTED_ROWS = [
    (2000, random_text(2000, 300) + " you grumpkin"),
    (2001, random_text(2001, 50)),
    (2002, random_text(2001, 50).title()),
    (2003, random_text(2003, 2000)),
    (2004, random_text(2003, 2000) + " ta"),
    (
        2005,
        f"{random_text(2005, 200)} {BENCHMARK_QUESTION.upper()} {random_text(2006, 200)}",
    ),
    (None, f"{random_text(2007, 200)} {BENCHMARK_QUESTION}"),
]
CLEAN_TRAINING_ROWS = [
    (doc_id, f"{random_text(doc_id, 40)} {text}")
    for doc_id, text, _ in TRAINING_EXAMPLES
]
ROWS = EDGE_CASE_ROWS + INJECTED_ROWS + CLEAN_TRAINING_ROWS
REMOVED_ROWS_BY_STAGE = {
    "toxicity": [row for row in ROWS if "grumpkin" in (row[1] or "")],
    "exact_dedup": [
        (1, None),
        (None, None),
        (4, "Word"),
        *[(9, random_text(9, 60))] * 2,
        (None, random_text(10, 40)),
        INJECTED_ROWS[1],
    ],
    "simhash_dedup": [EDGE_CASE_ROWS[2], INJECTED_ROWS[4]],
    "decontamination": INJECTED_ROWS[5:],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(is_toxic)) for doc_id, _, is_toxic in TRAINING_EXAMPLES]
    tables = {
        "documents": make_documents_df(spark, ROWS),
        "labels": create_local_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_df(
            spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_removes_only_expected_rows(spark, folder, tmp_path, caplog):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected = list(ROWS)
    input_dtypes, expected_logs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name)
        for row in REMOVED_ROWS_BY_STAGE[name]:
            expected.remove(row)
        assert docs.dtypes == input_dtypes
        assert sort_rows(docs.select("doc_id", "text").collect()) == sort_rows(
            expected
        ), name
        expected_logs.append(f"{name} kept {len(expected)} documents")

    with caplog.at_level("INFO", corpus_pipeline.logger.name):
        corpus_pipeline.run_pipeline(spark, folder, output=f"{tmp_path}/tokens")
    assert caplog.messages == expected_logs
    result_df = spark.read.parquet(f"{tmp_path}/tokens")
    assert sort_rows(result_df.select("doc_id").collect()) == sort_rows(
        row[:1] for row in expected
    )
    assert result_df.filter("round_trip AND n_tokens = size(ids)").count() == len(
        expected
    )


def test_existing_output_raises_before_reading_input(spark, tmp_path):
    with pytest.raises(FileExistsError):
        corpus_pipeline.run_pipeline(spark, f"{tmp_path}/absent", output=str(tmp_path))


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies]
)
def test_dedup_keeps_one_row_per_id_and_text(spark, folder, stage):
    rows = [(1, "said twice"), (None, "without any name")]
    docs = make_documents_df(spark, rows * 3, "fr").union(
        make_documents_df(spark, rows, "de")
    )
    deduplicated_df = stage(spark, docs, folder)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sort_rows(deduplicated_df.select("doc_id", "text", "lang").collect()) == [
        (*row, "de") for row in rows
    ]


def test_every_stage_handles_empty_input(spark, folder, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, folder).collect() == []
