"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Each text is keyed by a 64-bit hash, and the directory maps a key's leading bits to a bucket. An
overflowing bucket is split on the next bit, doubling the directory when needed, so each bucket is a
key range that fits in a single task's memory. That task chains texts with equal keys and compares
their bytes, so hash collisions never merge different texts.

The index consists of three Parquet tables in one folder:

- `directory`: the `bucket` for each key `prefix`.
- `records`: one row per document. Duplicates are combined map-side and point to one `head` record,
  so even a heavily duplicated text is shuffled only about once per task. A head record stores its
  text only if the key may be duplicated, so most texts are never shuffled.
- `buckets`: for each head record, the size and retained document of its full duplicate group.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from tiermart.llm.blocks import with_computed_columns
from tiermart.llm.bloom import BloomFilter
from tiermart.llm.documents import document_key_columns
from tiermart.llm.strings import lengths_to_offsets
from tiermart.operators.frames import aggregate_by
from tiermart.storage.scratch import (
    temporary_folder,
    brief_tables,
    materialize,
    write_and_read_back,
)

# The directory has at most 2**MAX_DEPTH entries of 4 bytes. Beyond that, buckets grow instead.
MAX_DEPTH = 23
# The Bloom filter of duplicate keys only reduces I/O, so saturation does not affect correctness.
MAX_FILTER_BYTES = 128 << 20
# Memory overhead per entry, excluding its text.
ENTRY_BYTES = 400
# For parallelism, buckets are split below the memory limit until each task has several.
BUCKETS_PER_TASK, MIN_BUCKET_BYTES = 4, 16 << 10
# A map task flushes its buffered records once they exceed this size.
MERGE_BYTES = 64 << 20

_GROUP_FIELDS = [
    ("keep_id", pa.int64()),
    ("keep_hash", pa.int64()),
    ("group_size", pa.int64()),
]
_BUCKET_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("key", pa.int64()), ("head", pa.int64()), *_GROUP_FIELDS]
)
_RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "text_hash", "record")),
        ("text_sha256", pa.string()),
        ("text", pa.binary()),
        *_BUCKET_SCHEMA,
    ]
)


@dataclass(frozen=True)
class Directory:
    """Extendible hash directory that maps the first `depth` bits of a key to a bucket."""

    depth: int
    buckets: np.ndarray

    @classmethod
    def grown(cls, prefix_sizes: np.ndarray, capacity: int) -> "Directory":
        """Split buckets until each fits in `capacity` or covers a single entry of `prefix_sizes`.

        `prefix_sizes` holds the total bytes for each key prefix of a fixed length.
        """
        cumulative_sizes = lengths_to_offsets(prefix_sizes)
        depth, is_bucket_start = 0, np.ones(1, bool)
        while True:
            bounds = np.append(np.flatnonzero(is_bucket_start), len(is_bucket_start))
            stride = len(prefix_sizes) >> depth
            overflowing = bounds[:-1][
                np.diff(cumulative_sizes[bounds * stride]) > capacity
            ]
            if stride == 1 or not len(overflowing):
                return cls(depth, np.cumsum(is_bucket_start, dtype=np.int32) - 1)
            # Only buckets from the last split can overflow, and each has one directory entry.
            # Double the directory and start a new bucket at the second of their two entries.
            doubled = np.zeros(2 * len(is_bucket_start), bool)
            doubled[::2], doubled[2 * overflowing + 1] = is_bucket_start, True
            depth, is_bucket_start = depth + 1, doubled

    def locate(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket for each unsigned key."""
        return self.buckets[keys >> 1 >> (63 - self.depth)]


@dataclass(slots=True)
class _DuplicateGroup:
    """A group of identical texts, with its first record, retained document key and row count."""

    text: bytes | None
    head: int
    keep_id: int | None
    keep_hash: int
    size: int = 0


class _ChainedHashTable:
    """Groups identical texts using separate chaining and buffers their input batches."""

    def __init__(self):
        self._chains: dict[int, list[_DuplicateGroup]] = defaultdict(list)
        self._batches: list[tuple[dict, list[_DuplicateGroup]]] = []
        self.bytes_held = 0

    def add(self, columns: dict, entries: Iterable[tuple]) -> None:
        """Add a batch of `(key, text, record_id, doc_id, text_hash[, count])` entries."""
        self._batches.append((columns, [self._group_of(*entry) for entry in entries]))

    def drain(self) -> Iterator[tuple[dict, list[_DuplicateGroup]]]:
        """Yield each batch, with group columns added, and its rows' groups, then clear the table."""
        for columns, groups in self._batches:
            columns["keep_id"] = [group.keep_id for group in groups]
            columns["keep_hash"] = [group.keep_hash for group in groups]
            columns["group_size"] = [group.size for group in groups]
            yield columns, groups
        self._chains.clear()
        self._batches, self.bytes_held = [], 0

    def _group_of(
        self, key, text, record_id, doc_id, text_hash, count=1
    ) -> _DuplicateGroup:
        chain = self._chains[key]
        group = next((group for group in chain if group.text == text), None)
        if group is None:
            chain.append(group := _DuplicateGroup(text, record_id, doc_id, text_hash))
            self.bytes_held += len(text or b"")
        elif _document_sort_key(doc_id, text_hash) > _document_sort_key(
            group.keep_id, group.keep_hash
        ):
            group.keep_id, group.keep_hash = doc_id, text_hash
        group.size += count
        self.bytes_held += ENTRY_BYTES
        return group


def _document_sort_key(doc_id: int | None, text_hash: int) -> tuple:
    return -math.inf if doc_id is None else doc_id, text_hash


def exact_duplicates(
    docs: DataFrame, bucket_bytes: int = 8 << 20, key_bits: int = 64
) -> DataFrame:
    """Find documents whose texts are identical after ASCII lowercasing.

    Returns one row per input row: `doc_id`, `text_hash`, `keep_id` (the largest ID in the duplicate
    group), `group_size`, `kept` and `text_sha256` of the lowercased text. Null text is treated as
    empty, and texts are compared in full regardless of length. Null IDs rank lowest, and ties on ID
    are broken by `text_hash`. Duplicate rows are each counted and get the same result. Empty input
    returns no rows, and other columns are ignored.
    """
    with temporary_folder(docs.sparkSession, "hash-index") as index_path:
        write_index(docs, index_path, bucket_bytes, key_bits)
        return materialize(read_dedup_results(docs.sparkSession, index_path), "copies")


def write_index(
    docs: DataFrame, index_path: str, bucket_bytes: int = 8 << 20, key_bits: int = 64
) -> None:
    """Write the index to a new `index_path`. Fewer `key_bits` give longer chains but the same results."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    keyed = with_computed_columns(
        docs.select(text), F.col("text"), partial(_keys, key_bits), "key long"
    )
    spark = docs.sparkSession
    with brief_tables(spark, "keys") as materialize_temp:
        key_stats = materialize_temp(
            aggregate_by(
                keyed, ["key"], repeated="count(*) > 1", size="max(length(text))"
            )
        )
        directory = _build_directory(key_stats, bucket_bytes)
        duplicate_keys = key_stats.where("repeated").select("key")
        bloom_filter = BloomFilter.of(
            duplicate_keys, duplicate_keys.count(), 0.01, MAX_FILTER_BYTES
        )
    entries = pa.table(
        {"prefix": np.arange(len(directory.buckets)), "bucket": directory.buckets}
    )
    spark.createDataFrame(entries).write.parquet(f"{index_path}/directory")

    # Assign and write record IDs in the same task, so retries cannot mix IDs from different attempts.
    docs_with_ids = docs.select(
        *document_key_columns(), F.monotonically_increasing_id().alias("record"), text
    )
    build_records = partial(
        _build_index_records,
        spark.sparkContext.broadcast((directory, bloom_filter)),
        key_bits,
    )
    records = write_and_read_back(
        docs_with_ids.mapInArrow(build_records, from_arrow_schema(_RECORD_SCHEMA)),
        f"{index_path}/records",
    )
    head_records = records.where("head = record").select("text", *_BUCKET_SCHEMA.names)
    merged_buckets = head_records.groupBy("bucket").applyInArrow(
        _merge_bucket, from_arrow_schema(_BUCKET_SCHEMA)
    )
    merged_buckets.write.parquet(f"{index_path}/buckets")


def read_dedup_results(spark: SparkSession, index_path: str) -> DataFrame:
    """Read `exact_duplicates` results from an index. Records per head are bounded, limiting join skew."""
    records = spark.read.parquet(f"{index_path}/records")
    records = records.select("doc_id", "text_hash", "text_sha256", "head")
    return records.join(spark.read.parquet(f"{index_path}/buckets"), "head").selectExpr(
        "doc_id",
        "text_hash",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AND text_hash = keep_hash AS kept",
        "text_sha256",
    )


def _build_directory(key_stats: DataFrame, capacity: int) -> Directory:
    """Build the directory from a size histogram with a few key ranges per expected bucket."""
    size_sql = f"sum({ENTRY_BYTES} + if(repeated, bigint(size), 0))"
    total_bytes = key_stats.selectExpr(size_sql).first()[0] or 0
    n_partitions = int(key_stats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    capacity = min(
        capacity,
        max(total_bytes // (BUCKETS_PER_TASK * n_partitions), MIN_BUCKET_BYTES),
    )
    prefix_bits = min(MAX_DEPTH, (total_bytes // capacity).bit_length() + 2)
    histogram = aggregate_by(
        key_stats, [f"shiftrightunsigned(key, {64 - prefix_bits})"], load=size_sql
    ).toArrow()
    prefix_sizes = np.zeros(1 << prefix_bits, np.int64)
    prefix_sizes[histogram[0].to_numpy()] = histogram[1].to_numpy()
    return Directory.grown(prefix_sizes, capacity)


def _normalise_and_hash(
    texts: pa.Array, key_bits: int
) -> tuple[list[bytes], np.ndarray]:
    """Return the lowercased texts and their unsigned hash keys."""
    lowercased = [text.lower() for text in texts.to_pylist()]
    hashes = np.fromiter(map(xxh3_64_intdigest, lowercased), np.uint64, len(lowercased))
    return lowercased, hashes << (64 - key_bits)


def _keys(key_bits: int, texts: pa.Array) -> tuple[np.ndarray]:
    return (_normalise_and_hash(texts, key_bits)[1].view(np.int64),)


def _build_index_records(
    index: Broadcast, key_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (directory, bloom_filter), hash_table = index.value, _ChainedHashTable()

    def flush() -> Iterator[pa.RecordBatch]:
        for columns, groups in hash_table.drain():
            rows = zip(columns["record"], groups)
            columns["text"] = [
                group.text if group.head == record_id else None
                for record_id, group in rows
            ]
            columns["head"] = [group.head for group in groups]
            yield pa.record_batch(columns, schema=_RECORD_SCHEMA)

    for batch in batches:
        texts, keys = _normalise_and_hash(batch["text"], key_bits)
        id_columns = batch.select(["record", "doc_id", "text_hash"]).to_pydict()
        candidate_texts = (
            text if maybe_duplicate else None
            for text, maybe_duplicate in zip(texts, bloom_filter.claims(keys))
        )
        columns = {
            "text_sha256": [sha256(text).hexdigest() for text in texts],
            "bucket": directory.locate(keys),
            "key": keys.view(np.int64),
        }
        hash_table.add(
            id_columns | columns,
            zip(keys.tolist(), candidate_texts, *id_columns.values()),
        )
        if hash_table.bytes_held > MERGE_BYTES:
            yield from flush()
    yield from flush()


def _merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge one bucket's head records, streaming the input so only distinct texts stay in memory."""
    hash_table = _ChainedHashTable()
    for batch in batches:
        entries = batch.select(
            ["key", "text", "head", "keep_id", "keep_hash", "group_size"]
        )
        key_columns = batch.select(["bucket", "key", "head"])
        hash_table.add(key_columns.to_pydict(), zip(*entries.to_pydict().values()))
    for columns, _ in hash_table.drain():
        yield pa.record_batch(columns, schema=_BUCKET_SCHEMA)
