"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a reference text sampled from labelled documents and stored as a suffix automaton.
A document is greedily parsed into the longest phrases that occur in that reference. Encoding a
phrase costs log2(reference length) bits, so the phrase count estimates the document's cross
entropy. The predicted language is the one that needs the fewest bits.

Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one space. The
full text is parsed in consecutive segments, and phrases never cross a segment boundary. This
vectorizes parsing across thousands of segments and prevents a single copied passage from
dominating the prediction.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiermart.llm.blocks import with_computed_columns
from tiermart.llm.documents import sanitize_text
from tiermart.llm.strings import Strings, byte_set, lengths_to_offsets, segment_sums
from tiermart.workers import prepare_workers

UNDETERMINED = "und"
SEGMENT_LENGTH = 256
MAX_LANGUAGES = 512

_PADDING, _SPACE = 0, ord(" ")
_LETTER_BYTES = byte_set(b"abcdefghijklmnopqrstuvwxyz", non_ascii=True)
_BYTE_TO_SYMBOL = np.where(_LETTER_BYTES, np.arange(256), _SPACE).astype(np.uint8)


def segment_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-padded segments, plus each normalized text's segment offset and symbol count."""
    strings = Strings.of(pc.utf8_lower(texts))
    symbols = _BYTE_TO_SYMBOL[strings.data]
    is_space = symbols == _SPACE
    drop_mask = np.zeros(len(symbols) + 1, bool)
    drop_mask[1:-1] = is_space[1:] & is_space[:-1]
    drop_mask[strings.offsets] = False
    lengths = np.diff(
        strings.offsets - np.searchsorted(np.flatnonzero(drop_mask), strings.offsets)
    )
    offsets = lengths_to_offsets(-(-lengths // SEGMENT_LENGTH))
    segment_lengths = np.full(offsets[-1], SEGMENT_LENGTH, np.int16)
    segment_lengths[offsets[1:][lengths > 0] - 1] = (
        lengths[lengths > 0] - 1
    ) % SEGMENT_LENGTH + 1
    segments = np.full((offsets[-1], SEGMENT_LENGTH), _PADDING, np.uint8)
    segments[np.arange(SEGMENT_LENGTH, dtype=np.int16) < segment_lengths[:, None]] = (
        symbols[~drop_mask[:-1]]
    )
    return segments, offsets, lengths


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 are exactly `reference`'s substrings."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, depth: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(transitions) - 1

    for symbol in reference:
        state = last
        last = add_state({}, 0, depths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if depths[target] > depths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], depths[state] + 1
            )
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


@dataclass(frozen=True)
class CrossParser:
    """A suffix automaton and its phrase cost. `arrows` holds (state, symbol, next state) rows."""

    arrows: np.ndarray
    bits_per_phrase: float

    @classmethod
    def of(cls, reference: bytes) -> "CrossParser":
        automaton = build_suffix_automaton(reference)
        transitions = [
            (state, *edge)
            for state, edges in enumerate(automaton)
            for edge in edges.items()
        ]
        # A symbol missing from a short reference still costs one byte to encode as a literal.
        return cls(np.array(transitions, np.int32), math.log2(len(reference) + 256))

    def phrases(self, symbols_by_position: np.ndarray) -> np.ndarray:
        """Count the phrases in each segment. Input row `i` holds every segment's `i`th symbol."""
        symbol_to_column, table = self._table
        entries, counts = np.zeros((2, symbols_by_position.shape[1]), np.int32)
        for symbols in symbols_by_position:
            entries = table.take((entries >> 1) + symbol_to_column.take(symbols))
            counts += entries & 1
        return counts

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """The symbol-to-column mapping and the flattened transition table, with one row per state.

        Each entry is twice the offset of the next state's row, plus one if the symbol starts a
        phrase. A failed match starts the next phrase. The table is much larger than `arrows`, so
        each worker builds it locally.
        """
        states, symbols, targets = self.arrows.T
        alphabet = np.union1d(symbols, [_PADDING])
        width = len(alphabet) + 1
        symbol_to_column = np.full(256, width - 1, np.uint8)
        symbol_to_column[alphabet] = np.arange(len(alphabet))
        table = np.zeros((targets.max() + 1, width), np.int32)
        table[states, symbol_to_column[symbols]] = 2 * width * targets
        table[0] += 1
        table = np.where(table == 0, table[0], table)
        table[:, symbol_to_column[_PADDING]] = 0
        return symbol_to_column, table.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """One parser per language, sorted by language name."""

    parsers: dict[str, CrossParser]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the predicted language, score and cross entropy of each text."""
        if not self.parsers:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
            )
        segments, offsets, lengths = segment_texts(texts)
        symbols_by_position = np.ascontiguousarray(segments.T)
        parsers = self.parsers.values()
        bits = np.array(
            [
                segment_sums(p.phrases(symbols_by_position), offsets)
                * p.bits_per_phrase
                for p in parsers
            ]
        )
        min_bits = bits.min(axis=0)
        excess_phrases = (bits - min_bits) / np.mean(
            [p.bits_per_phrase for p in parsers]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return (
            np.where(
                has_letter,
                np.array(list(self.parsers))[bits.argmin(axis=0)],
                UNDETERMINED,
            ),
            np.where(has_letter, 1 / np.exp(-excess_phrases).sum(axis=0), 0.0),
            pa.array(min_bits / np.maximum(lengths, 1), mask=~has_letter),
        )


def train_language_model(
    labelled_docs: DataFrame,
    documents_per_language: int = 2000,
    symbols_per_language: int = 1 << 16,
    total_symbols: int = 1 << 19,
) -> LanguageModel:
    """Train a model on rows with a non-null `lang` and at least one letter in `text`.

    About `documents_per_language` texts are sampled by hash. Their distinct segments form a
    reference capped at `symbols_per_language` or an equal share of `total_symbols`, whichever is
    smaller. An automaton has fewer than three transitions per symbol, which bounds the model at 36
    bytes per symbol for any corpus. The automata are built on the executors. Raises ValueError if
    there are more than `MAX_LANGUAGES` languages.
    """
    prepare_workers(labelled_docs.sparkSession)
    texts = labelled_docs.select("lang", sanitize_text("text").alias("text"))
    texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Duplicates are sampled all or none, so count distinct texts to avoid undersampling.
    text_counts = (
        texts.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .head(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not text_counts:
        return LanguageModel({})
    count_by_lang = F.create_map(
        *(F.lit(value) for row in text_counts for value in row)
    )
    is_sampled = (
        F.pmod(F.xxhash64("text"), count_by_lang[F.col("lang")])
        < documents_per_language
    )
    sample = texts.filter(is_sampled)
    sample = sample.mapInArrow(
        _segment_labelled_batches, "lang string, segment binary"
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("segment"))
    )
    max_segments = max(
        1,
        min(symbols_per_language, total_symbols // len(text_counts)) // SEGMENT_LENGTH,
    )
    references = (
        sample.withColumn("rank", rank)
        .filter(F.col("rank") <= max_segments)
        .groupBy("lang")
    )
    parsers_df = references.applyInArrow(
        _build_language_parser, "lang string, arrows binary, bits double"
    )
    parsers = {
        lang: CrossParser(np.frombuffer(transitions, np.int32).reshape(-1, 3), bits)
        for lang, transitions, bits in sorted(parsers_df.collect())
    }
    return LanguageModel(parsers)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column="text"
) -> DataFrame:
    """Add `lang_pred`, `score` and cross `entropy` (bits per symbol) without a shuffle.

    The score is the predicted language's softmax weight, where each extra phrase a language needs
    divides its weight by e. Ties go to the first language by name. Null texts and texts without
    letters get `und`, score 0 and null entropy, as do all texts if the model is empty. Texts may
    have any length, and duplicate rows get identical results. Other columns pass through unless
    they share a name with an output column.
    """
    output_schema = "lang_pred string, score double, entropy double"
    return with_computed_columns(
        docs, sanitize_text(text_column), model.predict, output_schema, 4 << 20
    )


def _segment_labelled_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        padded_segments, offsets, _ = segment_texts(batch["text"])
        languages = batch["lang"].take(
            np.repeat(np.arange(len(batch)), np.diff(offsets))
        )
        segments = pa.array(
            [row.tobytes().rstrip(b"\0") for row in padded_segments], pa.binary()
        )
        yield pa.record_batch({"lang": languages, "segment": segments})


def _build_language_parser(language: pa.Table) -> pa.Table:
    parser = CrossParser.of(b"\0".join(sorted(language["segment"].to_pylist())))
    parser_columns = {
        "arrows": [parser.arrows.tobytes()],
        "bits": [parser.bits_per_phrase],
    }
    return pa.table({"lang": language["lang"][:1]} | parser_columns)
