"""Test hash-index deduplication against a reference that groups by the text itself."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    sort_rows,
    random_text,
)
from tests.support import assert_matches_duckdb
from tiermart.llm import queries
from tiermart.llm.exact_dedup import Directory, exact_duplicates, write_index

SKEWED_DUPLICATE_ROWS = [
    (100 + n, random_text(n % 150 if n % 3 else 0, 20)) for n in range(600)
]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        retained_id = max(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, retained_id, len(ids), doc_id == retained_id, digest)
            for doc_id in ids
        ]
    return sort_rows(expected)


@pytest.mark.parametrize("key_bits", [64, 3])
def test_results_are_independent_of_hash_collisions_and_bucket_splits(spark, key_bits):
    result_df = exact_duplicates(
        make_documents_df(spark, EDGE_CASE_ROWS + SKEWED_DUPLICATE_ROWS), 2000, key_bits
    )
    assert sort_rows(result_df.drop("text_hash").collect()) == brute_force_dedup(
        EDGE_CASE_ROWS + SKEWED_DUPLICATE_ROWS
    )


def test_keeps_one_case_variant_when_ids_are_equal(spark):
    rows = exact_duplicates(make_documents_df(spark, [(1, "A"), (1, "a")])).collect()
    assert sorted(row.kept for row in rows) == [False, True]


def test_handles_empty_input(no_docs):
    assert exact_duplicates(no_docs).collect() == []


def test_splits_only_buckets_over_capacity():
    directory = Directory.grown(np.array([1, 1, 1, 1, 4, 4, 50, 0]), capacity=8)
    assert (directory.depth, directory.buckets.tolist()) == (
        3,
        [0, 0, 0, 0, 1, 1, 2, 3],
    )
    assert directory.locate(np.uint64([0, 1 << 63, 2**64 - 1])).tolist() == [0, 1, 3]
    assert Directory.grown(np.ones(8, int), capacity=8).locate(
        np.uint64([2**64 - 1])
    ) == [0]


def test_index_combines_duplicates_before_shuffle_and_omits_unique_texts(
    spark, settings, tmp_path
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    rows = [(n, random_text(n if n % 3 else 0, 20)) for n in range(900)]
    write_index(make_documents_df(spark, rows), str(tmp_path), bucket_bytes=20_000)
    records_df = spark.read.parquet(f"{tmp_path}/records")
    assert (
        records_df.count() == 900 and records_df.filter("text IS NOT NULL").count() < 20
    )
    assert (
        spark.read.parquet(f"{tmp_path}/directory").select("bucket").distinct().count()
        >= 12
    )


def test_query_matches_duckdb(spark, small_dir):
    assert_matches_duckdb(spark, queries.exact_dedup, [small_dir])
