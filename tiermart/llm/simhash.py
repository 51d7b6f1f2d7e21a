"""Near-duplicate detection with SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated first, so identical copies become a single node. When the bits are
split into bands, two fingerprints within the radius differ in at most `radius` bands (Manku et al.,
2007). Each combination of matching bands and their value defines a cell (an LSH bucket), and a
query only searches the trees of its own cells. This keeps the search exact without sending every
query to every tree.

Cells are packed into size-bounded shards, whose trees are built on the executors and materialized.
Most shards contain complete cells and are searched locally. A skewed cell is split across several
shards, whose trees are broadcast to each other's queries, or shuffled if they exceed the broadcast
limit. A search returns a spanning forest of its matches rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tiermart.llm.bktree import Forest
from tiermart.llm.blocks import with_computed_columns
from tiermart.llm.documents import document_key_columns
from tiermart.operators.components import connected_components
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, lookup_join
from tiermart.storage.scratch import brief_tables, materialize
from tiermart.workers import prepare_workers

SHINGLE_SEED = 42
MAX_BROADCAST_BYTES = 32 << 20
# Use more, finer-grained cells when the mean number of fingerprints per cell would exceed this.
MEAN_CELL_SIZE = 1024
MAX_CELLS_PER_FINGERPRINT = 64
LINKS_PER_TASK = 1 << 20

_EDGE_SCHEMA = "one long, other long"
_HASH_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash by bitwise majority vote over the XXH64 hashes of its word shingles."""
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a `fingerprint` column with the SimHash of `text` as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than one
    shingle is treated as a single shingle. Null texts and texts with no words get fingerprint 0.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return with_computed_columns(
        docs, text, partial(_fingerprints, shingle_words), "fingerprint long"
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 8192,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `text_hash`, `fingerprint`, `component_id` (the
    cluster's minimum ID) and `kept`, which flags that canonical document. Null and empty texts have
    fingerprint 0 and are matched like any other, and long texts are not truncated. A null ID is
    canonical only if its cluster has no other ID, and ties on ID are broken by `text_hash`.
    Duplicate rows get the same result. Empty input returns no rows, and other columns are ignored.
    """
    fingerprinted = with_fingerprints(
        docs.select(*document_key_columns(), "text"), shingle_words
    ).drop("text")
    fingerprinted = materialize(fingerprinted, "fingerprints")
    doc_sort_key = "struct(doc_id IS NULL AS nameless, doc_id, text_hash)"
    with brief_tables(docs.sparkSession, "simhash") as store:
        nodes = aggregate_by(
            fingerprinted,
            ["fingerprint"],
            leader=f"min({doc_sort_key})",
            copies="count(*)",
        )
        nodes = store(nodes)
        components = find_hamming_components(
            nodes.select("fingerprint"), max_distance, shard_size
        )
        clustered = nodes.join(broadcast_if_small(components), "fingerprint", "left")
        clustered = clustered.filter("copies > 1 OR component IS NOT NULL")
        clustered = clustered.withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
        canonical_docs = aggregate_by(clustered, ["component"], leader="min(leader)")
        canonical_lookup = lookup_join(
            clustered.drop("leader"), canonical_docs, ["component"]
        )
        canonical_lookup = materialize(
            canonical_lookup.select("fingerprint", "leader"), "leaders"
        )
    return lookup_join(
        fingerprinted, broadcast_if_small(canonical_lookup), ["fingerprint"], "left"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "fingerprint",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        f"leader IS NULL OR leader <=> {doc_sort_key} AS kept",
    )


def find_hamming_components(
    fingerprints: DataFrame, radius: int, shard_size: int = 8192
) -> DataFrame:
    """Return the connected `component` of each distinct `fingerprint` within `radius` of another."""
    if not 0 <= radius < MAX_CELLS_PER_FINGERPRINT:
        raise ValueError(
            f"the distance must be from 0 to {MAX_CELLS_PER_FINGERPRINT - 1} bits"
        )
    spark = fingerprints.sparkSession
    with brief_tables(spark, "bk-trees") as store:
        shards = store(_build_shard_trees(fingerprints, radius, shard_size))
        search_pairs = shards.selectExpr("trees AS queries", "trees").union(
            _pair_shards(shards)
        )
        edges = store(
            search_pairs.mapInArrow(partial(_search_neighbors, radius), _EDGE_SCHEMA)
        )

        # Contract bounded buckets of edges in memory so connected components needs fewer iterations.
        num_buckets = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
        bucketed = edges.groupBy(F.pmod(F.xxhash64("other"), F.lit(num_buckets)))
        components = connected_components(
            store(bucketed.applyInArrow(_contract_edges, _EDGE_SCHEMA)), "one", "other"
        )
        return components.withColumnRenamed("node", "fingerprint")


def build_cell_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `radius` match under at least one."""
    num_bands = radius + 1
    while (
        num_fingerprints
        > MEAN_CELL_SIZE * 2 ** (64 * (num_bands - radius) // num_bands)
        and math.comb(num_bands + 1, radius) <= MAX_CELLS_PER_FINGERPRINT
    ):
        num_bands += 1
    band_masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    masks = [sum(subset) for subset in combinations(band_masks, num_bands - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Build each shard's `trees`. A shard is a `pack` of cells or one `part` of an oversized pack."""
    prepare_workers(fingerprints.sparkSession)
    num_fingerprints = fingerprints.count()
    masks = build_cell_masks(num_fingerprints, radius)
    cells = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    num_packs = max(1, math.ceil(2 * num_fingerprints * len(masks) / shard_size))
    entries = fingerprints.withColumn("cell", F.explode(F.array(cells)))
    entries = entries.withColumn("pack", F.pmod("cell", F.lit(num_packs)))
    skewed_packs = aggregate_by(
        entries, ["pack"], parts=f"ceil(count(*) / {shard_size})"
    )
    skewed_packs = skewed_packs.filter("parts > 1")
    skewed_packs = (
        F.broadcast(skewed_packs) if num_packs <= MAX_BROADCAST_ROWS else skewed_packs
    )
    entries = lookup_join(entries, skewed_packs, ["pack"], "left").fillna({"parts": 1})
    entries = entries.withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
    shards = entries.groupBy("pack", "part")
    return shards.applyInArrow(
        _build_forest, "pack long, part long, parts long, size long, trees binary"
    )


def _pair_shards(shards: DataFrame) -> DataFrame:
    """Pair each part of a pack, as `queries`, with the `trees` of the pack's earlier parts.

    Edges are symmetric, so each pair only needs to be searched in one direction.
    """
    trees = shards.filter("part < parts - 1")
    if (trees.selectExpr("sum(size)").first()[0] or 0) <= MAX_BROADCAST_BYTES:
        trees = F.broadcast(trees)
    queries = shards.filter("part > 0").selectExpr(
        "pack", "trees AS queries", "explode(sequence(0L, part - 1)) AS part"
    )
    num_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paired = queries.repartition(num_partitions, "pack", "part").join(
        trees, ["pack", "part"]
    )
    return paired.select("queries", "trees")


def _fingerprints(shingle_words: int, texts: pa.Array) -> tuple[list[int]]:
    return ([simhash(text, shingle_words) for text in texts.to_pylist()],)


def _build_forest(shard: pa.Table) -> pa.Table:
    trees = Forest.of(
        shard["cell"].to_numpy(), shard["fingerprint"].to_numpy()
    ).to_bytes()
    shard_key = {column: shard[column][:1] for column in ("pack", "part", "parts")}
    return pa.table(shard_key | {"size": [len(trees)], "trees": [trees]})


class _UnionFind:
    """Disjoint sets of fingerprints, addressed by their indices in the input array."""

    def __init__(self, fingerprints: np.ndarray):
        self._members, self._member_at = np.unique(fingerprints, return_inverse=True)
        self._roots = np.arange(len(self._members))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        left = self._member_at[left]
        right = self._member_at[right]
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def links(self) -> dict[str, np.ndarray]:
        """Return an edge from each non-root member to its root, the minimum of its set."""
        roots = self._members[self._roots]
        is_non_root = roots != self._members
        return {"one": self._members[is_non_root], "other": roots[is_non_root]}


def _search_neighbors(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["queries"], batch["trees"]):
            queries, trees = (
                Forest.from_bytes(serialized.as_py()) for serialized in pair
            )
            union_find = _UnionFind(
                np.concatenate([queries.fingerprints, trees.fingerprints])
            )
            for query_indices, match_indices in trees.search(
                queries.cells, queries.fingerprints, radius
            ):
                union_find.unite(
                    query_indices, len(queries.fingerprints) + match_indices
                )
            yield pa.record_batch(union_find.links())


def _contract_edges(links: pa.Table) -> pa.Table:
    union_find = _UnionFind(
        np.concatenate([links["one"].to_numpy(), links["other"].to_numpy()])
    )
    union_find.unite(*np.arange(2 * len(links)).reshape(2, -1))
    return pa.table(union_find.links())
