"""Build a content-based manifest of a CSV delivery in a single pass over each file."""

import codecs
import hashlib
import json
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tiermart.model import SOURCE_TABLES
from tiermart.operators.frames import aggregate_by, union_all
from tiermart.sources import records
from tiermart.storage.files import Files

MANIFEST_SCHEMA = """
    snapshot_id string, fingerprint string, folder string, extracted_at timestamp,
    tables map<string, struct<
        filename string, file_hash string, size_bytes bigint, header string, row_count bigint,
        fault string>>
"""

_INSPECTION_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "file_hash": pa.string(),
        "size": pa.int64(),
        "header": pa.string(),
        "records": pa.int64(),
        "endings": pa.list_(pa.string()),
        "breaks": pa.list_(pa.string()),
        "fault": pa.string(),
    }
)
_EMPTY_HASH = hashlib.sha256().hexdigest()


@dataclass(frozen=True)
class DeliveredTable:
    """Metadata for the file, or folder of files, that holds one table in a delivery.

    A malformed table has an error message in `fault` and no `row_count`. `line_ending` is null if
    LF and CRLF are mixed. A table is `multiline` if a value contains a possible record terminator.
    """

    filename: str
    file_hash: str = _EMPTY_HASH
    size_bytes: int = 0
    header: str | None = None
    has_expected_header: bool = False
    row_count: int | None = None
    line_ending: str | None = None
    multiline: bool = True
    fault: str | None = None


@dataclass(frozen=True)
class Manifest:
    """Metadata describing the contents of a delivery at extraction time."""

    snapshot_id: str
    fingerprint: str
    folder: str
    extracted_at: str
    tables: dict[str, DeliveredTable]

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        fields = json.loads(text)
        tables = {
            name: DeliveredTable(**table)
            for name, table in fields.pop("tables").items()
        }
        return cls(**fields, tables=tables)


def describe_tables(
    spark: SparkSession, folder: str, file_names: Mapping[str, str] | None = None
) -> dict[str, DeliveredTable]:
    """Hash, count and validate the expected tables of a delivery, ignoring any other files.

    Each table is read from `<table>.csv` unless overridden in `file_names`. A multi-file table's
    hash is computed from its sorted file hashes, so it does not depend on the file names.
    """
    fs = Files(spark)
    reader = records.whole_file_session(spark).read.options(**records.TEXT_OPTIONS)
    resolved_names = {table: f"{table}.csv" for table in SOURCE_TABLES} | dict(
        file_names or {}
    )
    paths = {
        table: f"{folder}/{resolved_names[table]}" for table in sorted(SOURCE_TABLES)
    }
    scans = {
        table: reader.text(path) for table, path in paths.items() if fs.exists(path)
    }
    file_counts = +Counter(
        {table: len(scan.inputFiles()) for table, scan in scans.items()}
    )
    if not file_counts:
        return {}
    lines_df = union_all(
        records.file_lines(scans[t], f"'{t}' AS table_name") for t in file_counts
    )
    file_stats_df = lines_df.mapInArrow(
        _inspect_files, from_arrow_schema(_INSPECTION_SCHEMA)
    )
    table_stats = {
        table: stats
        for table, *stats in _aggregate_by_table(file_stats_df, file_counts).collect()
    }
    return {
        table: (
            DeliveredTable(resolved_names[table], *table_stats[table])
            if table in table_stats
            else DeliveredTable(
                resolved_names[table],
                fault=f"{resolved_names[table]} is empty, without even a header",
            )
        )
        for table in file_counts
    }


def fingerprint(tables: Mapping[str, DeliveredTable]) -> str:
    """Return a 16-digit hex hash that is identical for deliveries with the same content."""
    content = ",".join(
        sorted(f"{name}:{table.file_hash}" for name, table in tables.items())
    )
    return hashlib.sha256(content.encode()).hexdigest()[:16]


def _aggregate_by_table(
    file_stats_df: DataFrame, file_counts: Mapping[str, int]
) -> DataFrame:
    """Aggregate file stats into `DeliveredTable` fields. Listed files with no lines count as empty."""

    def build_lookup_sql(values_by_table: Mapping[str, object]) -> str:
        entries = ", ".join(
            f"{name!r}, {value!r}" for name, value in values_by_table.items()
        )
        return f"map({entries})[table_name]"

    header_sql = build_lookup_sql(
        {name: ",".join(table.source_columns) for name, table in SOURCE_TABLES.items()}
    )
    empty_count_sql = f"int({build_lookup_sql(file_counts)} - count(*))"
    table_stats_df = aggregate_by(
        file_stats_df,
        ["table_name"],
        hashes=f"sort_array(collect_list(file_hash) || array_repeat('{_EMPTY_HASH}', {empty_count_sql}))",
        size="sum(size)",
        header="min(header)",
        has_expected_header=f"every(lower(header) <=> {header_sql})",
        records="sum(records)",
        endings="array_distinct(flatten(collect_set(endings)))",
        breaks="flatten(collect_set(breaks))",
        fault=f"if({empty_count_sql} > 0, 'a file is empty, without even a header', min(fault))",
    )
    return table_stats_df.selectExpr(
        "table_name",
        "if(size(hashes) = 1, hashes[0], sha2(array_join(hashes, ''), 256))",
        "size",
        "header",
        "has_expected_header",
        "if(fault IS NULL, records, NULL)",
        "if(size(endings) = 1, endings[0], NULL)",
        "if(size(endings) = 1, arrays_overlap(breaks, endings), size(breaks) > 0)",
        "fault",
    )


def _inspect_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for metadata, chunks in records.group_by_file(batches):
        yield pa.RecordBatch.from_pylist(
            [_inspect_file(metadata, chunks)], _INSPECTION_SCHEMA
        )


def _inspect_file(metadata: dict, chunks: Iterator[bytes]) -> dict:
    column_count = len(SOURCE_TABLES[metadata["table_name"]].source_columns)
    scanner = records.RecordScanner(metadata["_source_file"], column_count)
    hasher = _FileHasher()
    error_message = None
    chunks = map(hasher.passing, chunks)
    try:
        deque(scanner.columns(chunks), maxlen=0)
    except records.MalformedCsvError as error:
        error_message = str(error)
        deque(chunks, maxlen=0)
    file_hash, has_trailing_newline = hasher.finish(metadata["size"])
    if not has_trailing_newline:
        # The final LF was added on read. If it formed a CRLF, treat the line endings as mixed.
        scanner.endings["\n"] += 1 if hasher.last_chunk.endswith(b"\r\n") else -1
    return metadata | {
        "file_hash": file_hash,
        "header": scanner.header and ",".join(name or "" for name in scanner.header),
        "records": scanner.records,
        "endings": list(+scanner.endings),
        "breaks": sorted(scanner.breaks),
        "fault": error_message,
    }


class _FileHasher:
    """Compute a file's SHA-256 incrementally from its lines.

    Lines do not reveal a byte order mark (BOM) or a trailing newline. Both are inferred from the file
    size at the end, so hashes are maintained with and without a BOM, and the last chunk is buffered.
    """

    def __init__(self):
        self._plain = hashlib.sha256()
        self._marked = hashlib.sha256(codecs.BOM_UTF8)
        self._size = 0
        self.last_chunk = b""

    def passing(self, chunk: bytes) -> bytes:
        self._plain.update(self.last_chunk)
        self._marked.update(self.last_chunk)
        self._size += len(chunk)
        self.last_chunk = chunk
        return chunk

    def finish(self, file_size: int) -> tuple[str, bool]:
        """Return the hex digest and whether the file ends with LF."""
        has_bom = file_size > self._size
        has_trailing_newline = (
            file_size - has_bom * len(codecs.BOM_UTF8) != self._size - 1
        )
        digest = self._marked if has_bom else self._plain
        digest.update(self.last_chunk if has_trailing_newline else self.last_chunk[:-1])
        return digest.hexdigest(), has_trailing_newline
