"""Tests for CSV reads, writes and manifests. All file contents are synthetic."""

import hashlib
import itertools
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from tests.shop import write_source_csvs, make_row
from tests.support import collect_sorted_rows
from tiermart.model import BRONZE, SOURCE_TABLES
from tiermart.operators.frames import create_local_df
from tiermart.plans.bronze import extract, load_bronze
from tiermart.plans.outcomes import NoInputError
from tiermart.sources.csv import read_csv, read_csv_lines, read_csv_snapshots, write_csv
from tiermart.sources.manifest import describe_tables
from tiermart.sources.records import MalformedCsvError, RecordScanner

TWO_COLUMN_TABLE = SOURCE_TABLES["category_translation"]

_CSV_FRAGMENTS = [
    "",
    '"',
    ",",
    "\n",
    "\r",
    "\\",
    " ",
    "\t",
    "#",
    "\0",
    "\ufeff",
    "\U0001f600",
    "null",
]
EDGE_CASE_VALUES = [
    None,
    "x" * 200_000,
    *map("".join, itertools.product(_CSV_FRAGMENTS, repeat=3)),
]


def as_field(value: str | None) -> str:
    if value is None:
        return ""
    needs_quotes = not value or any(character in value for character in '",\r\n')
    return '"' + value.replace('"', '""') + '"' if needs_quotes else value


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    values = EDGE_CASE_VALUES
    records = [(a, b, "007") for a, b in [*zip(values, reversed(values)), (None, None)]]
    records += [("a", "b", "1+1 = 2/100%"), ("a", "b", None)]
    source_df = create_local_df(
        spark, records, f"{TWO_COLUMN_TABLE.text_schema}, _snapshot_id string"
    )
    write_csv(source_df, str(tmp_path / "out"), "_snapshot_id")
    result_df = read_csv_snapshots(spark, str(tmp_path / "out"), TWO_COLUMN_TABLE)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(source_df)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_csv_maps_fields_by_position_and_preserves_line_breaks(
    spark, tmp_path, ending
):
    path = tmp_path / "names.csv"
    path.write_bytes(
        ending.join(["x,y", '"a\r\nb","c\nd"', ',""', '"say ""hi""",']).encode()
    )
    expected = [(None, ""), ("a\r\nb", "c\nd"), ('say "hi"', None)]
    assert collect_sorted_rows(read_csv(spark, str(path), TWO_COLUMN_TABLE)) == expected


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_without_multiline_values_is_split_across_tasks(
    spark, settings, warehouse, tmp_path, ending
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    values = [value for value in EDGE_CASE_VALUES if ending not in (value or "")]
    records = list(zip(values, reversed(values)))
    lines = ["x,y", *(",".join(map(as_field, record)) for record in records)]
    (tmp_path / f"{TWO_COLUMN_TABLE.name}.csv").write_bytes(ending.join(lines).encode())

    assert not extract(warehouse, str(tmp_path)).tables[TWO_COLUMN_TABLE.name].multiline
    assert [check.check_name for check in load_bronze(warehouse).failed_checks] == [
        "pk_null_product_category_name"
    ]
    bronze_df = warehouse.table(BRONZE, TWO_COLUMN_TABLE.name).select(
        *TWO_COLUMN_TABLE.source_columns
    )
    assert len(bronze_df.inputFiles()) > 1
    assert Counter(map(tuple, bronze_df.collect())) == Counter(records)


def test_snapshot_file_with_single_line_records_is_split_across_tasks(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    values = [
        value for value in EDGE_CASE_VALUES if not {"\r", "\n"} & set(value or "")
    ]
    records = [
        (a, b, "1+1 = 2%") for a, b in [*zip(values, reversed(values)), (None, None)]
    ]
    lines = [
        f"{as_field(a)},{as_field(b)}" + "\r" * (n % 2)
        for n, (a, b, _) in enumerate(records)
    ]
    partition_dir = tmp_path / "_snapshot_id=1+1 %3D 2%"
    partition_dir.mkdir()
    (partition_dir / "plain.csv").write_bytes("\n".join(["\ufeffx,y", *lines]).encode())
    df = read_csv_snapshots(spark, str(tmp_path), TWO_COLUMN_TABLE)
    assert len(df.inputFiles()) > 1 and Counter(map(tuple, df.collect())) == Counter(
        records
    )

    (partition_dir / "breaks.csv").write_bytes(b'x,y\n"a\nb",c\n')
    df = read_csv_snapshots(spark, str(tmp_path), TWO_COLUMN_TABLE)
    assert Counter(map(tuple, df.collect())) == Counter(
        [*records, ("a\nb", "c", "1+1 = 2%")]
    )

    # Inject a synthetic invalid UTF-8 byte.
    (partition_dir / "broken.csv").write_bytes(b"x,y\na,\xff\n")
    with pytest.raises((Py4JJavaError, PythonException), match="not valid UTF-8"):
        read_csv_snapshots(spark, str(tmp_path), TWO_COLUMN_TABLE)


@pytest.mark.parametrize("read", [read_csv, read_csv_lines])
@pytest.mark.parametrize("record", ["one", "one,two,three", "one,two,"])
def test_wrong_field_count_fails_even_with_column_pruning(
    spark, tmp_path, record, read
):
    path = tmp_path / "names.csv"
    path.write_text(f"x,y\na,b\n{record}\n")
    df = read(spark, str(path), TWO_COLUMN_TABLE)
    with pytest.raises(
        (Py4JJavaError, PythonException), match="MALFORMED_RECORD|have 2 fields"
    ):
        df.select("product_category_name").collect()


def test_manifest_has_hash_size_header_and_record_count(warehouse, tmp_path):
    source_dir = tmp_path / "delivery"
    reviews = [make_row("order_reviews", review_comment_message="two\nlines")] * 10_000
    write_source_csvs(source_dir, order_reviews=reviews, sellers=[], geolocation=None)
    (source_dir / "notes.csv").write_text("not,expected\n")

    manifest = extract(warehouse, str(source_dir))

    counts = {name: table.row_count for name, table in manifest.tables.items()}
    expected_tables = [name for name in SOURCE_TABLES if name != "geolocation"]
    assert counts == dict.fromkeys(expected_tables, 1) | {
        "order_reviews": 10_000,
        "sellers": 0,
    }
    hashes = []
    for name, table in sorted(manifest.tables.items()):
        content = (source_dir / f"{name}.csv").read_bytes()
        assert (table.file_hash, table.size_bytes) == (sha256(content), len(content))
        assert table.header == ",".join(SOURCE_TABLES[name].source_columns)
        hashes.append(f"{name}:{table.file_hash}")
    assert manifest.snapshot_id == sha256(",".join(hashes).encode())[:16]
    assert warehouse.manifest() == manifest
    assert (
        dict(collect_sorted_rows(warehouse.deliveries(), "table_name", "row_count"))
        == counts
    )


def test_record_count_handles_edge_case_values(warehouse, tmp_path):
    lines = ["x,y", *(f"key,{as_field(value)}" for value in EDGE_CASE_VALUES)]
    (tmp_path / f"{TWO_COLUMN_TABLE.name}.csv").write_bytes("\n".join(lines).encode())
    table = extract(warehouse, str(tmp_path)).tables[TWO_COLUMN_TABLE.name]
    assert (table.row_count, table.multiline) == (len(EDGE_CASE_VALUES), True)


def test_snapshot_id_depends_on_content_not_path(warehouse, tmp_path):
    updated_sellers = [make_row("sellers", seller_city="rio")]
    source_dirs = [write_source_csvs(tmp_path / name) for name in "ab"] + [
        write_source_csvs(tmp_path / "c", sellers=updated_sellers)
    ]
    original_id, copy_id, updated_id = (
        extract(warehouse, source_dir).snapshot_id for source_dir in source_dirs
    )
    assert original_id == copy_id != updated_id


def test_extracts_multi_file_table_with_custom_file_name(warehouse, tmp_path):
    parts = [b"x,y\na,b\n", b"x,y\nc,d\ne,f"]
    (tmp_path / "names").mkdir()
    for i, content in enumerate(parts):
        (tmp_path / "names" / f"{i}.csv").write_bytes(content)
    manifest = extract(
        warehouse, str(tmp_path), file_names={TWO_COLUMN_TABLE.name: "names"}
    )
    table = manifest.tables[TWO_COLUMN_TABLE.name]
    assert table.file_hash == sha256("".join(sorted(map(sha256, parts))).encode())
    assert (table.row_count, table.size_bytes) == (3, sum(map(len, parts)))


def test_hashes_files_of_any_size_via_hadoop_filesystem(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    contents = {
        "orders": b"",
        "sellers": b"\xef\xbb\xbfa,b,c,d",
        "customers": b"\xef\xbb\xbf\xff\n\n",
        TWO_COLUMN_TABLE.name: b"x,y\r\na,b\r\n" + b'"100%",\n' * 400_000 + b"c,d",
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content)
    mount_key = "fs.viewfs.mounttable.deliveries.link./in"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    tables = describe_tables(spark, "viewfs://deliveries/in")
    actual = {
        name: (table.file_hash, table.size_bytes) for name, table in tables.items()
    }
    assert actual == {
        name: (sha256(content), len(content)) for name, content in contents.items()
    }
    assert tables[TWO_COLUMN_TABLE.name].row_count == 400_002


def scan_records(*chunks: bytes) -> list[tuple]:
    batches = RecordScanner("names.csv", 2).columns(iter(chunks))
    return [
        record
        for columns in batches
        for record in zip(*(c.to_pylist() for c in columns))
    ]


@search_settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            *[st.none() | st.text('",\r\n a\0é')] * 2, st.sampled_from(["\n", "\r\n"])
        )
    )
)
def test_parsing_is_independent_of_chunk_boundaries(records):
    content = "x\n" + "".join(
        f"{as_field(a)},{as_field(b)}{ending}" for a, b, ending in records
    )
    lines = [line + b"\n" for line in content.encode().split(b"\n")[:-1]]
    assert (
        scan_records(content.encode())
        == scan_records(*lines)
        == [record[:2] for record in records]
    )


@pytest.mark.parametrize(
    ("record", "fault"),
    [
        (b'a,"open', "never closed"),
        (b'a,"open\nb,"open too', "misplaced quote"),
        (b'a,5" by 7"', "misplaced quote"),
        (b"a,s\xe3o paulo", "not valid UTF-8"),
        (b"a,b\rc", "carriage return"),
        (b"", "does not have 2 fields"),
    ],
)
def test_malformed_csv_error_reports_record_number_and_cause(record, fault):
    with pytest.raises(MalformedCsvError, match=f"names.csv: record 2 .*{fault}"):
        scan_records(b"x,y\na,b\n" + record + b"\n", b"c,d\n" * 1000)


def test_load_isolates_malformed_files_and_preserves_valid_edge_cases(
    warehouse, tmp_path
):
    contents = {
        "orders": b"",
        "customers": b'a,b,c,d,e\n1,2,3,4,5\n1,2,3,4,"5\n' + b"1,2,3,4,5\n" * 1000,
        "geolocation": b"a,b,c,d,e\n1,2,3,s\xe3o paulo,SP\n",
        "sellers": b'\xef\xbb\xbfa,b,c,d\ns1,1,rio,RJ\r\ns2,1,rio,\r\ns3,1,rio,""\ns4,1,rio,RJ',
        TWO_COLUMN_TABLE.name: b'x,y\r\n"a\r\nb","c\r"\n"d\ne",f\r\ng,\r\n',
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content)
    (tmp_path / "products.csv").mkdir()
    (tmp_path / "products.csv" / "sound.csv").write_bytes(
        b"header\n1,2,3,4,5,6,7,8,9\n"
    )
    (tmp_path / "products.csv" / "cut.csv").touch()
    extract(warehouse, str(tmp_path), "one")
    assert load_bronze(warehouse).tables("failed") == [
        "customers",
        "geolocation",
        "orders",
        "products",
    ]
    bronze_tables = warehouse.snapshot(BRONZE, "one")
    assert set(warehouse.published(BRONZE, "one")) == {"sellers", TWO_COLUMN_TABLE.name}
    assert collect_sorted_rows(bronze_tables["sellers"], "seller_state") == [
        (None,),
        ("",),
        ("RJ",),
        ("RJ",),
    ]
    expected = [("a\r\nb", "c\r"), ("d\ne", "f"), ("g", None)]
    assert (
        collect_sorted_rows(
            bronze_tables[TWO_COLUMN_TABLE.name], *TWO_COLUMN_TABLE.source_columns
        )
        == expected
    )


def test_extract_raises_without_source_files(warehouse, tmp_path):
    with pytest.raises(NoInputError):
        extract(warehouse, str(tmp_path))
