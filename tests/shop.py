"""A single-order sample dataset for building source CSV files and bronze tables in tests."""

import csv
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tiermart.model import SOURCE_TABLES
from tiermart.operators.frames import create_local_df
from tiermart.sources.raw import BronzeInput
from tiermart.transforms.silver import build_clean_tables

DEFAULT_ROWS = {
    "orders": [
        "o1",
        "c1",
        "delivered",
        "2023-01-01 10:00:00",
        "2023-01-01 10:05:00",
        "2023-01-02 08:00:00",
        "2023-01-03 14:00:00",
        "2023-01-05 00:00:00",
    ],
    "order_items": ["o1", "1", "p1", "s1", "2023-01-02 00:00:00", "99.90", "15.00"],
    "customers": ["c1", "ana", "01310", "sao paulo", "SP"],
    "products": ["p1", "informatica", "50", "200", "3", "500", "30", "10", "20"],
    "sellers": ["s1", "01310", "sao paulo", "SP"],
    "order_reviews": [
        "r1",
        "o1",
        "5",
        "Great",
        "Loved it",
        "2023-01-04",
        "2023-01-04 12:00:00",
    ],
    "order_payments": ["o1", "1", "credit_card", "3", "114.90"],
    "geolocation": ["01310", "-23.5505", "-46.6333", "sao paulo", "SP"],
    "category_translation": ["informatica", "computers"],
}


def make_row(table: str, **overrides: str | None) -> list[str | None]:
    """Return the table's default row with the given source columns overridden."""
    defaults = dict(zip(SOURCE_TABLES[table].source_columns, DEFAULT_ROWS[table]))
    assert overrides.keys() <= defaults.keys()
    return list((defaults | overrides).values())


def _build_tables(overrides: Mapping[str, list | None]) -> dict[str, list[list]]:
    tables = {name: [values] for name, values in DEFAULT_ROWS.items()} | dict(overrides)
    return {name: rows for name, rows in tables.items() if rows is not None}


def write_source_csvs(folder: Path, **overrides: list | None) -> str:
    """Write the sample dataset as CSV files with per-table row overrides. None omits a table."""
    folder.mkdir(exist_ok=True)
    for name, rows in _build_tables(overrides).items():
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([SOURCE_TABLES[name].source_columns, *rows])
    return str(folder)


class FakeBronzeLayer:
    """An in-memory bronze snapshot of the sample dataset, with per-table row overrides."""

    def __init__(
        self, spark: SparkSession, snapshot_id: str = "first", **overrides: list | None
    ):
        self.snapshot_id = snapshot_id
        self.inputs = {}
        for name, rows in _build_tables(overrides).items():
            source_df = create_local_df(spark, rows, SOURCE_TABLES[name].text_schema)
            bronze_df = source_df.selectExpr(
                "*", "TIMESTAMP '2023-02-01' AS _inserted_at"
            )
            self.inputs[name] = BronzeInput(bronze_df, snapshot_id, len(rows))

    def newest_snapshot(self) -> str:
        return self.snapshot_id

    def bronze_as_of(self, snapshot_id: str) -> dict[str, BronzeInput]:
        return self.inputs

    def clean(self) -> dict[str, DataFrame]:
        return build_clean_tables(
            {name: source.rows for name, source in self.inputs.items()}
        )
