"""Detect benchmark passages in training texts using winnowing (Schleimer et al., 2003).

Every word n-gram is hashed, and the minimum hash in each sliding window is kept as a fingerprint.
Texts that share a full window are guaranteed to share a fingerprint. Each block of documents is
matched against the benchmark's fingerprints, and each candidate is verified by extending it word by
word in both directions, so there are no false negatives or false positives.

The benchmark is always fingerprinted on executors. A small benchmark becomes a broadcast index,
which avoids shuffling text and prevents skew from very common passages. A larger one stays
distributed: Spark joins its distinct fingerprints to those of the documents, then compares the text
of the windows around each candidate. This takes three corpus scans regardless of benchmark size.
"""

import pickle
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermart.llm.blocks import map_blocks, with_computed_columns
from tiermart.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    sanitize_text,
    exclude_documents,
)
from tiermart.llm.strings import (
    Strings,
    TokenizedTexts,
    split_by_size,
    byte_set,
    to_list_array,
    splitmix64,
    offsets_to_segment_ids,
    expand_ranges,
)
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import lookup_join
from tiermart.storage.scratch import materialize
from tiermart.workers import prepare_workers

NGRAM_SIZE = 5

_WORD_BYTES = byte_set(
    (string.ascii_lowercase + string.digits).encode(), non_ascii=True
)
_MATCH_BATCH_SIZE = 1 << 17
# Sentinel word IDs that never match. _FOREIGN marks padding and out-of-vocabulary words in
# documents; _GAP marks padding in the benchmark.
_FOREIGN, _GAP = -1, -2
_RESULT_SCHEMA = (
    "n_words long, item_ids array<string>,"
    " spans array<struct<first_word: int, end_word: int, start: int, end: int>>"
)
_FINGERPRINTS_SCHEMA = "prints array<struct<width: int, fingerprint: long, place: int>>"
_WORD_OFFSETS_SCHEMA = "words array<string>, starts array<int>, ends array<int>"


def winnow(
    words: np.ndarray, ngram_size: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum-hash n-grams in each `window` of words.

    All ties are kept, so the selection within a window is independent of its context.
    """

    def rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
        return reduce(
            combine, (values[i : len(values) - width + 1 + i] for i in range(width))
        )

    hashes = splitmix64(
        rolling_reduce(
            words.astype(np.uint64), ngram_size, lambda acc, word: acc * 1000003 + word
        )
    )
    ngrams_per_window = window - ngram_size + 1
    min_hashes = np.pad(
        rolling_reduce(hashes, ngrams_per_window, np.minimum), ngrams_per_window - 1
    )
    positions = np.flatnonzero(
        hashes == rolling_reduce(min_hashes, ngrams_per_window, np.maximum)
    )
    return positions, hashes[positions]


@dataclass(frozen=True)
class _FingerprintIndex:
    """Sorted fingerprints of the benchmark items that share a window size."""

    window: int
    hashes: np.ndarray
    positions: np.ndarray

    @property
    def gram(self) -> int:
        return min(NGRAM_SIZE, self.window)

    @property
    def surroundings(self) -> np.ndarray:
        """Word offsets, relative to a fingerprint, covering every window that contains it."""
        return np.arange(self.gram - self.window, self.window)


class BenchmarkIndex:
    """Dictionary-encoded benchmark items and their fingerprints, using about 25 bytes per word."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        self._window = window
        self._item_ids = item_ids
        words = _words(texts)[1]
        encoded = words.strings.to_arrow().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._words, self._starts = self._spaced(
            encoded.indices.to_numpy(), words.offsets, _GAP
        )
        lengths = np.diff(words.offsets)
        windows = np.minimum(lengths, window)
        sizes = np.unique(windows[windows > 0]).tolist()
        self._prints = [
            self._fingerprints(size, np.where(windows == size, lengths, 0))
            for size in sizes
        ]

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
        """Return the word count, matching item IDs and matched spans for each text."""
        strings, words = _words(texts)
        word_ids = pc.index_in(words.strings.to_arrow(), self._vocabulary).fill_null(
            _FOREIGN
        )
        padded, starts = self._spaced(word_ids.to_numpy(), words.offsets, _FOREIGN)
        is_match = np.zeros(len(padded), bool)
        pairs = np.zeros(0, np.int64)
        for index in self._prints:
            for (
                doc_positions,
                item_positions,
                match_starts,
                lengths,
            ) in self._shared_runs(padded, index):
                is_match[expand_ranges(match_starts, lengths)] = True
                new_pairs = _find_text_indices(
                    starts, doc_positions
                ) << 32 | _find_text_indices(self._starts, item_positions)
                pairs = np.union1d(pairs, new_pairs)

        text_range = np.arange(len(texts) + 1)
        item_ids = self._item_ids.take(pairs & 0xFFFFFFFF)
        span_starts, span_ends = (
            (np.flatnonzero(np.diff(is_match)) + 1).reshape(-1, 2).T
        )
        text_indices = _find_text_indices(starts, span_starts)
        first_word = span_starts - starts[text_indices]
        end_word = span_ends - starts[text_indices]
        first = words.offsets[text_indices] + first_word
        last = words.offsets[text_indices] + end_word - 1
        spans = {
            "first_word": first_word,
            "end_word": end_word,
            "start": strings.code_points(words.starts[first], text_indices),
            "end": strings.code_points(
                words.starts[last] + words.strings.lengths[last], text_indices
            ),
        }
        return (
            np.diff(words.offsets),
            to_list_array(np.searchsorted(pairs >> 32, text_range), item_ids),
            to_list_array(
                np.searchsorted(text_indices, text_range),
                pa.record_batch(spans).to_struct_array(),
            ),
        )

    def _spaced(self, word_ids: np.ndarray, offsets: np.ndarray, pad_id: int):
        """Return the word IDs with one window of padding around each text, and the new text starts."""
        starts = offsets[:-1] + self._window * np.arange(1, len(offsets))
        padded = np.full(len(word_ids) + self._window * len(offsets), pad_id, np.int32)
        padded[expand_ranges(starts, np.diff(offsets))] = word_ids
        return padded, starts

    def _fingerprints(self, window: int, lengths: np.ndarray) -> _FingerprintIndex:
        """Index the fingerprints within the first `lengths` words of each item."""
        ngram_size = min(NGRAM_SIZE, window)
        positions, hashes = winnow(self._words, ngram_size, window)
        item_indices = _find_text_indices(self._starts, positions)
        in_bounds = (item_indices >= 0) & (
            positions + ngram_size <= (self._starts + lengths)[item_indices]
        )
        index = _FingerprintIndex(window, hashes[in_bounds], positions[in_bounds])
        # Deduplicate contexts within each item so that repetitive items don't multiply matches.
        contexts = [
            self._words[index.positions + shift] for shift in index.surroundings
        ]
        contexts = np.column_stack(
            [*contexts, item_indices[in_bounds].astype(np.int32)]
        )
        unique_indices = np.unique(
            contexts.view(f"V{4 * contexts.shape[1]}"), return_index=True
        )[1]
        unique_indices = unique_indices[np.argsort(index.hashes[unique_indices])]
        return _FingerprintIndex(
            window, index.hashes[unique_indices], index.positions[unique_indices]
        )

    def _shared_runs(self, words: np.ndarray, index: _FingerprintIndex):
        """Yield batches of fingerprint matches that extend to at least a full window.

        Each batch holds document positions, benchmark positions, match starts and match lengths.
        """
        positions, hashes = winnow(words, index.gram, index.window)
        lower_bounds = np.searchsorted(index.hashes, hashes)
        matched = index.hashes.take(lower_bounds, mode="clip") == hashes
        positions = positions[matched]
        lower_bounds = lower_bounds[matched]
        counts = np.searchsorted(index.hashes, hashes[matched], "right") - lower_bounds
        lookback = index.window - index.gram
        for batch in split_by_size(counts, _MATCH_BATCH_SIZE):
            doc_positions = np.repeat(positions[batch], counts[batch])
            item_positions = index.positions[
                expand_ranges(lower_bounds[batch], counts[batch])
            ]
            offsets = index.surroundings
            is_equal = (
                words[doc_positions[:, None] + offsets]
                == self._words[item_positions[:, None] + offsets]
            )
            left_lengths = np.logical_and.accumulate(
                is_equal[:, :lookback][:, ::-1], axis=1
            ).sum(axis=1)
            lengths = left_lengths + np.logical_and.accumulate(
                is_equal[:, lookback:], axis=1
            ).sum(axis=1)
            verified = lengths >= index.window
            yield doc_positions[verified], item_positions[verified], (
                doc_positions - left_lengths
            )[verified], lengths[verified]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_bytes: int = 16 << 20
) -> DataFrame:
    """Find every occurrence of `window` consecutive words of a benchmark item in a document.

    `benchmark` has `item_id` and `text` columns; items shorter than `window` must match in full.
    A-Z is lowercased, and text is split on non-alphanumeric ASCII characters.

    Returns one row per input row: `doc_id`, `text_hash`, `n_words`, `n_hit` (the number of matched
    words), the distinct `item_ids` as sorted strings, and the merged `spans` as end-exclusive word
    and code point offsets. Null text in either table is treated as empty, and texts are never
    truncated. Items with a null ID still match but are not listed; items sharing an ID are listed
    once. Duplicate rows get identical results, either table may be empty, and other columns are
    ignored. A benchmark of up to `shard_bytes` is broadcast; a larger one uses a distributed join.
    """
    items = _prepare_benchmark_items(benchmark)
    can_broadcast = _fits_size_limit(items, shard_bytes)
    index = _build_index(items, window) if can_broadcast else _empty_index(window)
    results = docs.select(
        *document_key_columns(), _search_index(docs, index).alias("found")
    )
    results = results.select(*DOCUMENT_KEY, "found.*")
    if not can_broadcast:
        results = _merge_matches(results, _find_matches_by_join(docs, items, window))
    return results.selectExpr(
        *DOCUMENT_KEY,
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word) AS n_hit",
        "sort_array(array_distinct(array_compact(item_ids))) AS item_ids",
        "spans",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_bytes: int = 16 << 20
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` finds no match.

    For a benchmark of up to `shard_bytes`, this is a plain filter that shuffles no documents.
    """
    items = _prepare_benchmark_items(benchmark)
    if _fits_size_limit(items, shard_bytes):
        return docs.filter(
            F.size(_search_index(docs, _build_index(items, window)).spans) == 0
        )
    return exclude_documents(docs, _find_matches_by_join(docs, items, window))


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    return items.distinct()


def _fits_size_limit(items: DataFrame, max_bytes: int) -> bool:
    (size,) = items.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)) + 8L)"
    ).first()
    return (size or 0) <= max_bytes


def _search_index(docs: DataFrame, index: BenchmarkIndex) -> Column:
    return map_blocks(
        docs.sparkSession, sanitize_text("text"), index.search, _RESULT_SCHEMA
    )


def _empty_index(window: int) -> BenchmarkIndex:
    empty = pa.array([], pa.string())
    return BenchmarkIndex(empty, empty, window)


def _build_index(items: DataFrame, window: int) -> BenchmarkIndex:
    """Build the index in a single task. The caller must first check that the benchmark is small."""
    prepare_workers(items.sparkSession)
    index_df = items.repartition(1).mapInArrow(
        partial(_build_pickled_index, window), "pickled binary"
    )
    rows = index_df.collect()
    return pickle.loads(rows[0].pickled) if rows else _empty_index(window)


def _build_pickled_index(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        columns = (
            column.combine_chunks() for column in pa.Table.from_batches(all_batches)
        )
        yield pa.record_batch(
            {"pickled": [pickle.dumps(BenchmarkIndex(*columns, window))]}
        )


def _find_matches_by_join(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Return `item_ids` and `spans` for each window that a document shares with the benchmark."""

    def compute_fingerprints(
        df: DataFrame, widths: list[int] | None, *keys: str
    ) -> DataFrame:
        winnowed = with_computed_columns(
            df, F.col("text"), partial(_prints, window, widths), _FINGERPRINTS_SCHEMA
        )
        return winnowed.selectExpr(*keys, "inline(prints)")

    item_fingerprints = materialize(
        compute_fingerprints(items, None).drop("place").distinct(), "fingerprints"
    )
    widths = [
        width for (width,) in item_fingerprints.select("width").distinct().collect()
    ]
    texts = docs.select(*document_key_columns(), sanitize_text("text").alias("text"))
    matches = lookup_join(
        compute_fingerprints(texts, widths, *DOCUMENT_KEY),
        item_fingerprints,
        item_fingerprints.columns,
        "left_semi",
    )
    starts_sql = f"explode(sequence(greatest(place + least({NGRAM_SIZE}, width) - width, 0), place))"
    candidates = aggregate_by(
        matches.selectExpr("*", f"{starts_sql} AS at"),
        DOCUMENT_KEY,
        tries="collect_set(struct(at, width))",
    )
    candidates = lookup_join(
        texts, materialize(candidates, "suspects"), DOCUMENT_KEY, nulls_match=True
    )

    # Slice the windows before exploding to avoid copying the full word array into every row.
    windows_sql = f"""transform(filter(tries, t -> t.at + t.width <= size(words)), t -> struct(
        {_passage_sql("t.at", "t.width")} AS passage,
        array(named_struct('first_word', t.at, 'end_word', t.at + t.width,
            'start', starts[t.at], 'end', ends[t.at + t.width - 1])) AS spans))"""
    tokenized = with_computed_columns(
        candidates, F.col("text"), _tokenize_with_offsets, _WORD_OFFSETS_SCHEMA
    )
    windows = tokenized.selectExpr(*DOCUMENT_KEY, f"inline({windows_sql})")

    width = f"least(size(words), {window})"
    passages_sql = f"transform(sequence(0, size(words) - {width}), at -> {_passage_sql('at', width)})"
    passages = with_computed_columns(
        items, F.col("text"), _tokenize_with_offsets, _WORD_OFFSETS_SCHEMA
    ).selectExpr(
        "item_id", f"explode(if(size(words) > 0, {passages_sql}, NULL)) AS passage"
    )
    passages = aggregate_by(passages, ["passage"], item_ids="collect_set(item_id)")
    return lookup_join(windows, passages, ["passage"])


def _passage_sql(start: str, width: str) -> str:
    """Build a SQL expression that concatenates `width` elements of `words`, beginning at `start`."""
    return f"array_join(transform(sequence({start}, {start} + {width} - 1), i -> words[i]), ' ')"


def _prints(
    window: int, widths: list[int] | None, texts: pa.Array
) -> tuple[pa.ListArray]:
    """Compute each text's fingerprints for every window size in `widths`.

    If `widths` is None, each text is a benchmark item and uses its word count, capped at `window`.
    Words are hashed rather than dictionary-encoded, so tasks agree without a shared vocabulary.
    """
    words = _words(texts)[1]
    head, tail = words.strings.packed()
    word_hashes = np.pad(splitmix64(head ^ splitmix64(tail)), (0, window))
    text_indices = offsets_to_segment_ids(words.offsets)
    item_widths = np.minimum(np.diff(words.offsets), window)
    results = [np.zeros((3, 0), np.int64)]
    for width in (
        np.unique(item_widths[item_widths > 0]).tolist() if widths is None else widths
    ):
        ngram_size = min(NGRAM_SIZE, width)
        positions, hashes = winnow(word_hashes, ngram_size, width)
        in_bounds = positions < len(text_indices)
        positions = positions[in_bounds]
        hashes = hashes[in_bounds].view(np.int64)
        is_valid = positions + ngram_size <= words.offsets[text_indices[positions] + 1]
        if widths is None:
            is_valid &= item_widths[text_indices[positions]] == width
        results.append(
            np.stack([positions, np.full_like(positions, width), hashes])[:, is_valid]
        )
    results = np.hstack(results)
    positions, sizes, hashes = np.ascontiguousarray(results[:, np.argsort(results[0])])
    relative_positions = positions - words.offsets[text_indices[positions]]
    fingerprints = pa.record_batch(
        {"width": sizes, "fingerprint": hashes, "place": relative_positions}
    )
    return (
        to_list_array(
            np.searchsorted(positions, words.offsets), fingerprints.to_struct_array()
        ),
    )


def _tokenize_with_offsets(texts: pa.Array) -> list[pa.ListArray]:
    """Return each text's words with their start and end offsets in code points."""
    strings, words = _words(texts)
    byte_bounds = words.starts, words.starts + words.strings.lengths
    char_offsets = [
        strings.code_points(bound, offsets_to_segment_ids(words.offsets))
        for bound in byte_bounds
    ]
    tokens = words.strings.to_arrow().cast(pa.string())
    return [to_list_array(words.offsets, values) for values in (tokens, *char_offsets)]


def _merge_matches(results: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the item IDs and spans of `matches` to `results`, merging overlapping or adjacent spans."""
    matches_by_doc = aggregate_by(
        matches,
        DOCUMENT_KEY,
        more_ids="flatten(collect_set(item_ids))",
        more_spans="flatten(collect_set(spans))",
    )
    spans_sql = "concat(spans, coalesce(more_spans, array()))"
    combined = lookup_join(
        results, matches_by_doc, DOCUMENT_KEY, "left", nulls_match=True
    ).selectExpr(
        *DOCUMENT_KEY,
        "n_words",
        "concat(item_ids, coalesce(more_ids, array())) AS item_ids",
        f"sort_array(transform({spans_sql}, s -> struct(s.first_word, s.start))) AS opens",
        f"sort_array(transform({spans_sql}, s -> struct(s.end_word, s.end))) AS closes",
    )
    # With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    merged_spans_sql = """zip_with(
        filter(opens, (o, i) -> coalesce(o.first_word > get(closes, i - 1).end_word, true)),
        filter(closes, (c, i) -> coalesce(get(opens, i + 1).first_word > c.end_word, true)),
        (o, c) -> struct(o.first_word, c.end_word, o.start, c.end))"""
    return combined.withColumn("spans", F.expr(merged_spans_sql))


def _words(texts: pa.Array) -> tuple[Strings, TokenizedTexts]:
    strings = Strings.of(pc.ascii_lower(texts))
    return strings, strings.words(_WORD_BYTES)


def _find_text_indices(starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(starts, positions, "right") - 1
