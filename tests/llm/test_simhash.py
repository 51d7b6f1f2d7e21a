"""Test SimHash fingerprints, BK-tree search and connected components against brute force."""

import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    sort_rows,
    random_text,
)
from tiermart.llm import queries, simhash
from tiermart.llm.bktree import Forest, hamming_distance
from tiermart.operators.frames import create_local_df


def fingerprint(text: str | None) -> int:
    words = ascii_lower(text).encode().split()
    shingles = [
        words[start : start + 3] for start in range(max(1, len(words) - 2)) if words
    ]
    hashes = np.uint64(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(
    fingerprints: list[int], radius: int
) -> dict[int, frozenset]:
    components = {fp: frozenset([fp]) for fp in fingerprints}
    for fp in components:
        for other_fp in components:
            if (
                other_fp not in components[fp]
                and ((fp ^ other_fp) % 2**64).bit_count() <= radius
            ):
                merged = components[fp] | components[other_fp]
                components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = brute_force_components([fp for _, fp in doc_fingerprints], 3)
    rows_with_ids = [row for row in doc_fingerprints if row[0] is not None]
    return sort_rows(
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in rows_with_ids
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    )


def make_clustered_fingerprints(seed: int) -> list[int]:
    """Generate random fingerprints, a dense cluster varying only in 12 bits, and a long chain."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    fingerprints += [fingerprints[0] ^ rng.getrandbits(12) for _ in range(250)]
    for _ in range(150):
        fingerprints.append(
            fingerprints[-1] ^ sum(1 << bit for bit in rng.sample(range(64), 3))
        )
    return np.unique(np.uint64(fingerprints)).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 3, 20])
def test_bktree_search_matches_brute_force_within_each_cell(radius):
    fingerprints = np.array(make_clustered_fingerprints(radius))
    cells = fingerprints % 3
    forest = Forest.from_bytes(
        Forest.of(cells[cells < 2], fingerprints[cells < 2]).to_bytes()
    )
    actual_pairs = [
        pair
        for query_indices, node_indices in forest.search(cells, fingerprints, radius)
        for pair in zip(fingerprints[query_indices], forest.fingerprints[node_indices])
    ]
    is_neighbor = (
        (hamming_distance(fingerprints[:, None], fingerprints) <= radius)
        & (cells[:, None] == cells)
        & (cells < 2)
    )
    assert sorted(actual_pairs) == sorted(
        zip(*(fingerprints[indices] for indices in np.nonzero(is_neighbor)))
    )


@pytest.mark.parametrize("count", [10, 10**9, 10**11])
def test_near_duplicate_fingerprints_share_a_cell_at_any_corpus_size(count):
    masks = simhash.build_cell_masks(count, 3)
    rng = random.Random(count)
    assert count / 2 ** (masks[-1] % 2**64).bit_count() <= 4 * simhash.MEAN_CELL_SIZE
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize("large", [False, True])
def test_components_are_independent_of_partitioning(spark, monkeypatch, large):
    if large:
        monkeypatch.setattr(simhash, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(simhash, "LINKS_PER_TASK", 2000)
        monkeypatch.setattr(simhash, "MEAN_CELL_SIZE", 1e-3)
    fingerprints = make_clustered_fingerprints(7)
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint long")
    actual = simhash.find_hamming_components(
        fingerprints_df, 3, shard_size=64
    ).collect()
    expected = {
        fp: min(members)
        for fp, members in brute_force_components(fingerprints, 3).items()
        if len(members) > 1
    }
    assert dict(actual) == expected and len(actual) == len(expected)


def test_handles_edge_case_rows_and_near_duplicates(spark, no_docs):
    rows = EDGE_CASE_ROWS + [
        (100 + n, random_text(1, 900) + f" edit{n}") for n in range(12)
    ]
    result_rows = simhash.near_duplicates(make_documents_df(spark, rows)).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result_rows
    ]
    assert sort_rows(actual) == brute_force_dedup(rows)
    assert all(row.kept == (row.doc_id == row.component_id) for row in result_rows)
    assert sum(row.component_id == 100 for row in result_rows) == 12
    assert simhash.near_duplicates(no_docs).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force_dedup(rows)
    ]
    assert sort_rows(queries.simhash_dedup(spark, small_dir).collect()) == sort_rows(
        expected
    )
