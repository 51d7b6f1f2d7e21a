"""Test winnowing-based decontamination against a brute-force n-gram search."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    sort_rows,
    random_text,
)
from tests.support import get_executed_plan
from tiermart.llm import queries
from tiermart.llm.decontamination import (
    BenchmarkIndex,
    find_contamination,
    remove_contaminated,
)
from tiermart.operators.frames import create_local_df

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BENCHMARK_ITEMS = [
    (1, None),
    (2, "..."),
    (3, "TWO, words!"),
    (4, " ".join(random_text(9, 60).split()[5:25])),
    (4, " ".join(random_text(9, 60).split()[5:25])),
    (10, " ".join(random_text(9, 60).split()[20:35])),
    (10, " ".join(random_text(9, 60).split()[35:45])),
    (5, " ".join(random_text(13, 220_000).split()[-10:])),
    (6, "ha " * 300),
    (7, "日本語のテキスト"),
    (8, "zz " + " ".join(random_text(10, 40).split()[:9])),
    (None, random_text(12, 12)),
]


def make_reference_matcher(items: list[tuple], window: int = 10):
    """Return a function that maps a text to its word count, matching item IDs and merged spans."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = WORD_PATTERN.findall(ascii_lower(text))
        for start in range(max(1, len(words) - window + 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)

    def search(text: str | None) -> tuple:
        matches = list(WORD_PATTERN.finditer(ascii_lower(text)))
        words = [match[0] for match in matches]
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ids
        starts, ends = (
            sorted(pos for pos in hit_positions if pos + step not in hit_positions)
            for step in (-1, 1)
        )
        spans = [
            (first, last + 1, matches[first].start(), matches[last].end())
            for first, last in zip(starts, ends)
        ]
        return len(words), sorted(map(str, matched_ids - {None})), spans

    ngram_sizes = set(map(len, item_ids_by_ngram))
    return search


@pytest.mark.parametrize("window", [1, 4, 10, 13])
def test_index_search_has_no_false_negatives_or_positives(window):
    rng = random.Random(window)

    def make_text(max_words: int) -> str:
        return " ".join(
            rng.choices(["a", "b", "é"], [5, 4, 1], k=rng.randint(0, max_words))
        )

    for _ in range(40):
        items = [(n, make_text(30)) for n in range(4)]
        texts = [make_text(200) for _ in range(8)]
        item_ids, item_texts = zip(*items)
        index = BenchmarkIndex(
            pa.array(map(str, item_ids)), pa.array(item_texts), window
        )
        word_counts, matched_ids, spans = index.search(pa.array(texts))
        spans = [[tuple(span.values()) for span in row] for row in spans.to_pylist()]
        expected = map(make_reference_matcher(items, window), texts)
        assert list(zip(word_counts, matched_ids.to_pylist(), spans)) == list(expected)


@pytest.mark.parametrize(
    ("items", "shard_bytes"),
    [(BENCHMARK_ITEMS, 10**6), (BENCHMARK_ITEMS, 300), ([], 10**6)],
)
def test_handles_edge_case_rows_with_single_or_multiple_shards(
    spark, odd_docs, items, shard_bytes
):
    benchmark_df = create_local_df(spark, items, "item_id long, text string")
    rows = find_contamination(odd_docs, benchmark_df, shard_bytes=shard_bytes).collect()
    actual = [
        (row.doc_id, row.n_words, row.item_ids, list(map(tuple, row.spans)))
        for row in rows
    ]
    search = make_reference_matcher(items)
    assert sort_rows(actual) == sort_rows(
        (doc_id, *search(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    assert all(
        row.n_hit == sum(span[1] - span[0] for span in row.spans) for row in rows
    )

    clean_df = remove_contaminated(odd_docs, benchmark_df, shard_bytes=shard_bytes)
    expected = [row for row in EDGE_CASE_ROWS if not search(row[1])[2]]
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(expected)


@pytest.mark.parametrize("shard_bytes", [10**6, 300])
def test_benchmark_is_indexed_on_executors(spark, monkeypatch, shard_bytes):
    rng = random.Random(shard_bytes)

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(
            rng.choices(["a", "B,", "é"], k=rng.randint(min_words, max_words))
        )

    def spy_init(index, item_ids, texts, window, original_init=BenchmarkIndex.__init__):
        indexed_on_driver.extend(texts)
        original_init(index, item_ids, texts, window)

    indexed_on_driver = []
    monkeypatch.setattr(BenchmarkIndex, "__init__", spy_init)
    items = [(n, make_text(3, 40)) for n in range(30)]
    docs = [(n, make_text(0, 200)) for n in range(100)]
    benchmark_df = create_local_df(spark, items, "item_id long, text string")
    rows = find_contamination(
        make_documents_df(spark, docs), benchmark_df, shard_bytes=shard_bytes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.item_ids, list(map(tuple, row.spans)))
        for row in rows
    ]
    search = make_reference_matcher(items)
    assert sorted(actual) == [(doc_id, *search(text)) for doc_id, text in docs]
    assert not indexed_on_driver


def test_handles_empty_input(spark, no_docs):
    benchmark_df = make_documents_df(spark, BENCHMARK_ITEMS).withColumnRenamed(
        "doc_id", "item_id"
    )
    assert find_contamination(no_docs, benchmark_df).collect() == []


def test_query_matches_brute_force_without_a_shuffle(spark, small_dir):
    search = make_reference_matcher(
        queries.read_table(spark, small_dir, "benchmark").collect()
    )
    expected = []
    for row in queries.read_table(spark, small_dir, "documents").collect():
        n_words, item_ids, spans = search(row.text)
        n_hit = sum(span[1] - span[0] for span in spans)
        digest = sha256(",".join(item_ids).encode())
        expected.append(
            (row.doc_id, n_words, n_hit, len(item_ids), digest.hexdigest(), n_hit > 0)
        )
    result_df = queries.decontamination(spark, small_dir)
    assert sort_rows(result_df.collect()) == sort_rows(expected) and any(
        row[-1] for row in expected
    )
    assert "Exchange" not in get_executed_plan(result_df)
