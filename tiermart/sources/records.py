"""Strict CSV parsing: each file is read sequentially, in a single task, with bounded memory.

Spark's CSV reader is too permissive for a warehouse. It lets an unclosed quote consume the rest of
a file, replaces invalid UTF-8, skips empty lines, and accepts only one line ending at a time.
Instead, Spark streams each file's lines here through its own file systems for hashing, validation
and parsing.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import suppress
from functools import cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tiermart.workers import prepare_workers

# A quote that stays open for more than this many bytes is treated as unterminated.
MAX_RECORD_BYTES = 64 << 20

# Split lines on LF only, so that every CR reaches the scanner.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
_WHOLE_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4t",
    "spark.sql.files.openCostInBytes": "4t",
}


class MalformedCsvError(ValueError):
    """Raised when a file is not well-formed CSV, so its record boundaries are ambiguous."""


@cache
def _sibling_session(spark: SparkSession) -> SparkSession:
    return spark.newSession()


def whole_file_session(spark: SparkSession) -> SparkSession:
    """Return a session that inherits the config of `spark` and reads each file in its own task."""
    prepare_workers(spark)
    session = _sibling_session(spark)
    for name, value in (
        spark.conf.getAll | _WHOLE_FILE_SETTINGS
    ).items() - session.conf.getAll.items():
        # Configs that cannot be set per session already apply to the whole application.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    return session


def file_lines(text_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return a text scan's lines as bytes, with the file metadata that `group_by_file` yields."""
    size_expr = "if(_metadata.file_block_start = 0, _metadata.file_size, raise_error('file too large'))"
    return text_df.selectExpr(
        "binary(value) AS line",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_name AS _source_file",
        f"{size_expr} AS size",
        *extra_columns,
    )


def group_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Group `file_lines` output by file, yielding each file's metadata and LF-terminated chunks."""

    def iter_chunks() -> Iterator[tuple[dict, bytes]]:
        for batch in filter(len, batches):
            file_boundaries = np.flatnonzero(np.diff(batch["file"].to_numpy())) + 1
            for start, stop in pairwise([0, *file_boundaries, len(batch)]):
                (metadata,) = batch.slice(start, 1).drop_columns("line").to_pylist()
                lines = pa.ListArray.from_arrays(
                    [start, stop], batch["line"].cast(pa.binary())
                )
                yield metadata, pc.binary_join(lines, b"\n")[0].as_py() + b"\n"

    for metadata, file_chunks in groupby(iter_chunks(), key=lambda chunk: chunk[0]):
        yield metadata, (content for _, content in file_chunks)


class RecordScanner:
    """Parses one file into records of `width` fields, tracking its header, row count and newlines.

    `endings` counts record terminators by type. `breaks` holds the newline types seen in values.
    """

    def __init__(self, name: str, width: int):
        self._name = name
        self._width = width
        self._unfinished = b""
        self.header: list[str | None] | None = None
        self.records = 0
        self.endings: Counter[str] = Counter()
        self.breaks: set[str] = set()

    def columns(self, chunks: Iterator[bytes]) -> Iterator[list[pa.Array]]:
        """Yield column arrays, excluding the header. Raise MalformedCsvError on the first error."""
        for chunk in chunks:
            content = self._unfinished + chunk
            data = np.frombuffer(content, np.uint8)
            is_special = (
                (data == _QUOTE) | (data == _COMMA) | (data == _CR) | (data == _LF)
            )
            positions = np.flatnonzero(is_special)
            quoted = np.logical_xor.accumulate(data[positions] == _QUOTE)
            record_ends = np.flatnonzero((data[positions] == _LF) & ~quoted)
            end_index = record_ends[-1] + 1 if len(record_ends) else 0
            end_offset = positions[end_index - 1] + 1 if end_index else 0
            if end_offset:
                yield self._split(
                    data[:end_offset], positions[:end_index], quoted[:end_index]
                )
            self._unfinished = content[end_offset:]
            if len(self._unfinished) > MAX_RECORD_BYTES:
                break
        if self._unfinished:
            raise self._broken(0, "opens a quote that is never closed")

    def _split(
        self, data: np.ndarray, positions: np.ndarray, quoted: np.ndarray
    ) -> list[pa.Array]:
        """Parse complete records. `quoted` flags the special bytes after which a quote is open."""
        tokens = data[positions]
        before = data[positions - 1]
        after = data.take(positions + 1, mode="clip")
        is_quote = tokens == _QUOTE
        ends_record = (tokens == _LF) & ~quoted
        is_unquoted_cr = (tokens == _CR) & ~quoted
        ends_field = ends_record | (tokens == _COMMA) & ~quoted
        record_ends = positions[ends_record]
        field_counts = np.diff(np.flatnonzero(ends_record[ends_field]), prepend=-1)
        header_rows = int(self.header is None)

        invalid_open = quoted & ~np.isin(before, [_QUOTE, _COMMA, _LF])
        invalid_close = ~quoted & ~np.isin(after, [_QUOTE, _COMMA, _CR, _LF])
        width_mismatches = record_ends[header_rows:][
            field_counts[header_rows:] != self._width
        ]
        error_offsets = {
            "is not valid UTF-8": _find_undecodable(data),
            "has an unmatched or misplaced quote": positions[
                is_quote & (invalid_open | invalid_close)
            ],
            "has a carriage return outside quotes": positions[
                is_unquoted_cr & (after != _LF)
            ],
            f"does not have {self._width} fields": width_mismatches,
        }
        if errors := [
            (offsets[0], reason)
            for reason, offsets in error_offsets.items()
            if len(offsets)
        ]:
            offset, reason = min(errors)
            raise self._broken(np.searchsorted(record_ends, offset), reason)

        crlf_count = int(is_unquoted_cr.sum())
        self.endings += {"\r\n": crlf_count, "\n": len(record_ends) - crlf_count}
        newline_masks = {
            "\r": tokens == _CR,
            "\n": tokens == _LF,
            "\r\n": (tokens == _CR) & (after == _LF),
        }
        self.breaks |= {
            newline for newline, mask in newline_masks.items() if (mask & quoted).any()
        }

        # Keep special bytes only inside quotes, and unescape each doubled quote to a single one.
        drop_mask = ~quoted | is_quote & (before != _QUOTE)
        field_offsets = np.append(0, (positions + 1 - np.cumsum(drop_mask))[ends_field])
        has_quotes = np.diff(np.cumsum(is_quote)[ends_field], prepend=0) > 0
        validity_bitmap = np.packbits(
            has_quotes | (np.diff(field_offsets) > 0), bitorder="little"
        )
        buffers = (
            validity_bitmap,
            field_offsets.astype(np.int32),
            np.delete(data, positions[drop_mask]),
        )
        buffers = [pa.py_buffer(buffer) for buffer in buffers]
        fields = pa.Array.from_buffers(pa.string(), len(field_offsets) - 1, buffers)
        if header_rows:
            self.header, fields = (
                fields[: field_counts[0]].to_pylist(),
                fields[field_counts[0] :],
            )
        self.records += len(record_ends) - header_rows
        return [fields[column :: self._width] for column in range(self._width)]

    def _broken(self, record_offset: int, reason: str) -> MalformedCsvError:
        record_number = self.records + record_offset + (self.header is not None)
        location = f"record {record_number}" if record_number else "the header"
        return MalformedCsvError(f"{self._name}: {location} {reason}")


def _find_undecodable(data: np.ndarray) -> list[int]:
    try:
        str(data, "utf-8")
    except UnicodeDecodeError as error:
        return [error.start]
    return []
