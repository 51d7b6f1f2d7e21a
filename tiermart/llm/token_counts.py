"""Exact token counts using a two-tier lookup in each task.

The first tier is a compact hash table of token counts for the most frequent pre-tokens, built once
and broadcast. Misses fall back to a per-worker cache, and only cache misses reach the tokenizer.
To find the frequent pre-tokens, each task counts over all its texts and only a bounded top-k
summary is shuffled. The tiers affect performance only, not the counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiermart.llm.blocks import BLOCK_SIZE, with_computed_columns
from tiermart.llm.documents import sanitize_text
from tiermart.llm.hashtable import PackedHashTable
from tiermart.llm.pretokens import PretokenCache, encode_pretokens, pretokenize
from tiermart.llm.strings import PACKED_BYTES, Strings, split_by_size, segment_sums
from tiermart.operators.frames import aggregate_by
from tiermart.workers import prepare_workers

_PROBE_TEXT = "It's a  probe,\n\n of 12 words: naïve \t cuts\r\nchange its count. "


@dataclass(frozen=True)
class TokenCounter:
    """Count tokens using a tokenizer's JSON `definition` and a precomputed lookup table.

    `frequent` maps each frequent pre-token to its token count plus one.
    """

    definition: str
    frequent: PackedHashTable

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte count and token count of each text."""
        strings = Strings.of(texts)
        pretokens, text_offsets = pretokenize(strings)
        counts = self.frequent.get(pretokens.packed()) - 1
        miss_indices = np.flatnonzero(counts < 0)
        distinct_counts, inverse_indices = self._cache.get(
            pretokens.to_arrow().take(miss_indices)
        )
        counts[miss_indices] = np.array(distinct_counts, np.int32)[inverse_indices]
        return strings.lengths, segment_sums(counts, text_offsets)

    @cached_property
    def _cache(self) -> PretokenCache[int]:
        return PretokenCache(_tokenizer(self.definition), len)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    table_entries: int = 150_000,
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` columns using a local `tokenizers` JSON file.

    The broadcast table holds at most `table_entries` pre-tokens in 20-byte slots, chosen by
    frequency from per-task summaries of all texts. The second tier gives exact counts for the
    rest. No special tokens, padding or truncation are applied, and a special token that appears
    literally in the text counts as that token. Raises ValueError if the tokenizer merges across words.

    Both counts are 0 for null or empty text, and long texts are counted in full. Duplicate rows get
    the same results, empty input returns no rows, and other columns pass through unless they share
    a name with an output column.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_word_independence(_tokenizer(definition))
    texts = docs.select(sanitize_text(text_column).alias("text"))
    frequent = frequent_pretokens(texts, table_entries).select("piece")
    add_counts = partial(_add_token_counts, definition)
    entries = frequent.mapInArrow(add_counts, "piece binary, tokens long").toArrow()
    keys = Strings.of(entries["piece"].combine_chunks()).packed()
    counter = TokenCounter(
        definition, PackedHashTable(keys, entries["tokens"].to_numpy() + 1)
    )
    return with_computed_columns(
        docs, sanitize_text(text_column), counter.count, "n_bytes long, n_tokens long"
    )


def frequent_pretokens(texts: DataFrame, entries: int) -> DataFrame:
    """Return up to `entries` of the most frequently repeated short pre-tokens in `text`, as `piece`.

    Each task reports only its own top `entries`, so the frequency in `times` is a lower bound.
    """
    prepare_workers(texts.sparkSession)
    summaries = texts.mapInArrow(
        partial(_count_partition_pretokens, entries), "piece binary, times long"
    )
    merged = aggregate_by(summaries, ["piece"], times="sum(times)").filter("times > 1")
    return merged.orderBy(F.desc("times"), "piece").limit(entries)


def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _validate_word_independence(tokenizer: Tokenizer) -> None:
    pretokens = (
        pretokenize(Strings.of(pa.array([_PROBE_TEXT])))[0].to_arrow().cast(pa.string())
    )
    encode = partial(tokenizer.encode, add_special_tokens=False)
    if [
        token for pretoken in pretokens.to_pylist() for token in encode(pretoken).ids
    ] != encode(_PROBE_TEXT).ids:
        raise ValueError(
            "the tokenizer does not encode words independently of each other"
        )


def _count_partition_pretokens(
    entries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_counts = []
    for batch in batches:
        for block in split_by_size(Strings.of(batch["text"]).lengths, BLOCK_SIZE):
            pretokens, _ = pretokenize(Strings.of(batch["text"][block]))
            short_pretokens = (
                pretokens.to_arrow()
                .filter(pretokens.lengths <= PACKED_BYTES)
                .cast(pa.binary())
            )
            partial_counts.append(
                pa.record_batch(
                    short_pretokens.value_counts().flatten(), ["piece", "times"]
                )
            )
            if sum(map(len, partial_counts)) > 6 * entries:
                partial_counts = [_top_pretokens(partial_counts, 2 * entries)]
    if partial_counts:
        yield _top_pretokens(partial_counts, entries)


def _top_pretokens(
    partial_counts: list[pa.RecordBatch], entries: int
) -> pa.RecordBatch:
    combined = pa.Table.from_batches(partial_counts)
    pretokens = combined["piece"].combine_chunks().dictionary_encode()
    frequencies = np.bincount(
        pretokens.indices.to_numpy(), combined["times"].to_numpy()
    ).astype(np.int64)
    top_indices = np.argsort(-frequencies, kind="stable")[:entries]
    return pa.record_batch(
        {
            "piece": pretokens.dictionary.take(top_indices),
            "times": frequencies[top_indices],
        }
    )


def _add_token_counts(
    definition: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = _tokenizer(definition)
    for batch in batches:
        token_counts = np.fromiter(
            map(len, encode_pretokens(tokenizer, batch["piece"].to_pylist())), np.int64
        )
        yield pa.record_batch({"piece": batch["piece"], "tokens": token_counts})
