"""Test that operators return the same results when input tasks fail mid-batch and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, sort_rows, random_text
from tests.llm.test_toxicity import TRAINING_EXAMPLES
from tiermart.llm.exact_dedup import exact_duplicates
from tiermart.llm.language import identify_language, train_language_model
from tiermart.llm.pii import find_personal_data
from tiermart.llm.simhash import near_duplicates
from tiermart.llm.toxicity import classify_toxicity
from tiermart.storage.scratch import materialize

# One third of the input rows share the same text. The email address is synthetic.
DUPLICATE_ROWS = [
    (doc_id, f"{random_text(0, 30)} write to ann@mail.test")
    for doc_id in range(len(TRAINING_EXAMPLES) // 2)
]


def languages(docs: DataFrame) -> DataFrame:
    return identify_language(docs, train_language_model(docs))


def toxicity(docs: DataFrame) -> DataFrame:
    return classify_toxicity(
        docs, docs.selectExpr("doc_id", "contains(text, 'grumpkin') AS label")
    )


def fail_first_task_attempt(docs: DataFrame, marker_dir: str) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it yields half a batch."""

    def inject_failure(batches):
        task_context = TaskContext.get()
        for batch in batches:
            if not task_context.attemptNumber():
                yield batch[: len(batch) // 2]
                open(f"{marker_dir}/{task_context.taskAttemptId()}", "w").close()
                raise ConnectionError("the task was lost")
            yield batch

    return docs.mapInArrow(inject_failure, docs.schema)


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    df = make_documents_df(
        spark, [row[:2] for row in TRAINING_EXAMPLES] + DUPLICATE_ROWS, "xx"
    )
    return materialize(df.select("doc_id", "text", "lang"), "documents")


@pytest.mark.parametrize(
    "operator",
    [exact_duplicates, near_duplicates, find_personal_data, languages, toxicity],
)
def test_task_retries_do_not_drop_or_duplicate_rows(docs, tmp_path, operator):
    rows_after_retry = operator(fail_first_task_attempt(docs, str(tmp_path))).collect()
    assert any(tmp_path.iterdir()) and len(rows_after_retry) == docs.count()
    assert sort_rows(rows_after_retry) == sort_rows(operator(docs).collect())
