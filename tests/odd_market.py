"""Generate a small synthetic marketplace dataset with edge cases and deliberately corrupt values.

Values are drawn from small pools so that ties, duplicates and conflicts are common. The first
snapshot is missing a table, the next two are valid, and the last is corrupted.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiermart.model import BRONZE, GOLD_TABLES, SOURCE_TABLES, stored_schema
from tiermart.sources.load_history import (
    CHECK_EVENTS_SCHEMA,
    FILE_MANIFEST_SCHEMA,
    LOAD_EVENTS_SCHEMA,
)

SNAPSHOTS = ["ff", "007", "a b/c=%*", "1e3"]
SCHEMAS = {f"raw_{name}": stored_schema(BRONZE, name) for name in SOURCE_TABLES} | {
    "file_manifest": FILE_MANIFEST_SCHEMA,
    "load_events": LOAD_EVENTS_SCHEMA,
    "check_events": CHECK_EVENTS_SCHEMA,
}

_START_TIME = datetime(2023, 9, 1, tzinfo=UTC)
_PRODUCTS = [
    "p0",
    "p1",
    "p2",
    "p3",
    "p4",
    "p5",
    "p7",
    "P1",
    "p1 ",
    "",
    "～",
    "\U0001f600",
]
_SELLERS = ["s1", "s2", "s3", "S1", "s5", "s6"]
_CATEGORIES = ["toys", "TOYS", " toys", "books", "untranslated", "", None]
_ZIP_PREFIXES = ["01310", "1310", "20000", "30000", "40000", "50000", "60000", ""]
_STATES = ["SP", "sp", " rj ", "R", "", "ç"]
_MALFORMED_VALUES = [
    None,
    "",
    "  ",
    "\t",
    "n/a",
    "1,5",
    "1 2",
    "0x1F",
    "NaN",
    "inf",
    "1e400",
    "1.5d",
    "１",
]
_INVALID_TIMESTAMPS = [
    "2023",
    "2023-02-30",
    "17:45:00",
    "2023-1-5",
    "0000-01-01",
    "2023-01-05 24:00:00",
]
_COMMENTS = [
    None,
    "",
    " ",
    "null",
    'a "b", c\\',
    "x\r\ny\nz\r",
    "good GOOD",
    "bad \U0001f621",
]
_COORDINATES = [
    ("-23.55", "-46.63"),
    ("-23.55", "-46.63"),
    (" -23.9 ", "-4.66e1"),
    ("-23.2", "-46.5"),
    ("10", "179.9"),
    ("10", "-179.9"),
    ("89.9", "0"),
    ("89.9", "170"),
    ("95", "10"),
]
_CHECK_DETAILS = [
    None,
    "",
    "not json",
    '{"violations": 3}',
    '{"violations": "-4", "null_count": 2, "row_count": 100}',
    '{"violations": 1.0, "orphan_count": 1e2, "cast_failures": " 1", "null_count": "+1"}',
    '{"duplicate_rows": 9223372036854775808, "unexpected_nulls": 5}',
    '{"nested": {"violations": 7}, "orphan_count": [1], "null_count": true}',
    '{"violation\\u0073" : 9, "null_count":\n"010"}',
    '{"violations": 3',
    '{"violations": 3} trailing',
    "{'violations': 3}",
    '[{"violations": 3}]',
]


class _MarketDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def time(self, day: int) -> str:
        date = f"{_START_TIME + timedelta(days=day):%Y-%m-%d}"
        time_suffixes = [
            "",
            " 00:00:00",
            " 10:00:00",
            "T10:00:00Z",
            " 10:20:00.5",
            "T22:30:00-03:00",
        ]
        return self.pick(["{}", "{}", " {}\t"]).format(date + self.pick(time_suffixes))

    def optional(
        self, value: str, invalid_values: list[str | None] = _MALFORMED_VALUES
    ) -> str | None:
        return self.pick(invalid_values) if self.random.random() < 0.15 else value

    def optional_time(self, day: int) -> str | None:
        return self.optional(
            self.time(day + self.random.randint(-2, 9)),
            _MALFORMED_VALUES + _INVALID_TIMESTAMPS,
        )

    def money(self) -> str:
        return self.pick(
            ["10", "10.00", " 25.5 ", "1.005", "-1.005", "1e2", ".5", "0", "+7."]
        )

    def sound_tables(self) -> dict[str, list[list]]:
        pick = self.pick
        tables = {name: [] for name in SOURCE_TABLES}
        for i in range(70):
            order_id, day = f"o{i}", pick(
                [0, 1, 1, 30, 90, 91, 92, 121, 122, 130, 210, 215, 222]
            )
            if self.random.random() < 0.9:
                timestamps = [
                    self.time(day),
                    *(self.optional_time(day) for _ in range(4)),
                ]
                status = pick(
                    ["delivered", "delivered", "DELIVERED", "canceled", "unavailable"]
                )
                tables["orders"].append(
                    [order_id, f"c{pick([i, i, 3])}", status, *timestamps]
                )
            if self.random.random() < 0.9:
                customer_unique_id = pick(["reseller", f"u{i // 2}", f"u{i}", ""])
                address = [
                    pick(_ZIP_PREFIXES),
                    pick(["rio", " Rio", ""]),
                    pick(_STATES),
                ]
                tables["customers"].append([f"c{i}", customer_unique_id, *address])
            for item_seq in range(pick([0, 1, 1, 2, 3, 9])):
                item_fields = [pick(_PRODUCTS), pick(_SELLERS), self.optional_time(day)]
                tables["order_items"].append(
                    [order_id, f" {item_seq}", *item_fields, self.money(), self.money()]
                )
            for payment_seq in range(pick([0, 1, 1, 4])):
                payment_fields = [
                    pick(["card", "CARD", "voucher"]),
                    pick(["1", "+3", "-1"]),
                    self.money(),
                ]
                tables["order_payments"].append(
                    [order_id, str(payment_seq), *payment_fields]
                )
            for review_seq in range(pick([0, 1, 1, 3])):
                review_fields = [
                    pick(["1", "2", "5", "5", "0", "32767"]),
                    pick(_COMMENTS),
                    pick(_COMMENTS),
                ]
                timestamps = [self.time(day), self.time(day + 3)]
                tables["order_reviews"].append(
                    [f"r{review_seq}", order_id, *review_fields, *timestamps]
                )
        for product_id in self.random.sample(_PRODUCTS, 10):
            product_rng = random.Random(
                product_id if self.random.random() < 0.7 else self.random.random()
            )
            sizes = product_rng.choices(
                ["1", " 20", "0", "-3", "30", "12.5", None, "2147483647"], k=7
            )
            tables["products"].append(
                [product_id, product_rng.choice(_CATEGORIES), *sizes]
            )
        for seller_id in self.random.sample([*_SELLERS, "idle", "idle too"], 7):
            tables["sellers"].append(
                [seller_id, pick(_ZIP_PREFIXES), "town", pick(_STATES)]
            )
        for prefix in _ZIP_PREFIXES[1:] + self.random.choices(
            _ZIP_PREFIXES, k=pick([3, 12])
        ):
            tables["geolocation"].append(
                [prefix, *pick(_COORDINATES), pick("ab"), pick(_STATES)]
            )
        translations = [
            ["toys", pick(["games", "fun"])],
            ["TOYS", "games"],
            ["books", None],
            ["", ""],
        ]
        return tables | {"category_translation": translations}

    def damaged(self, rows: list[list]) -> list[list]:
        """Return the rows plus some exact duplicates and some copies with one corrupted value."""
        extra_rows = []
        for row in self.random.choices(rows, k=2 + len(rows) // 4):
            row_copy = list(row)
            col_index = self.random.randrange(len(row))
            row_copy[col_index] = self.pick(
                [row[col_index]] * 3 + [f" {row[col_index]}", "ABC", *_MALFORMED_VALUES]
            )
            extra_rows += [row_copy] * self.pick([1, 1, 2])
        return rows + extra_rows

    def raw_tables(self) -> dict[str, list[list]]:
        raw = {f"raw_{name}": [] for name in SOURCE_TABLES}
        skipped_tables = [
            ["geolocation"],
            ["sellers"],
            ["orders", "category_translation"],
            [],
        ]
        for snapshot_index, snapshot_id in enumerate(SNAPSHOTS):
            for name, rows in self.sound_tables().items():
                if name in skipped_tables[snapshot_index]:
                    continue
                is_last = snapshot_id == SNAPSHOTS[-1]
                for row in self.damaged(rows) if is_last else rows:
                    minutes = (
                        self.pick([0, 0, 60, 61]) if name.startswith("order") else 0
                    )
                    loaded_at = _START_TIME + timedelta(
                        days=300 + snapshot_index, minutes=minutes
                    )
                    raw[f"raw_{name}"].append(
                        [*row, snapshot_id, "run", loaded_at, f"{name}.csv"]
                    )
        return raw

    def moment(self) -> datetime:
        days = self.pick([0, 1, 2, 29, 30, 45])
        minutes = self.pick([0, 0, 20, 30, 60, 91, 1439])
        return _START_TIME + timedelta(days=days, minutes=minutes)

    def history(self) -> dict[str, list[list]]:
        pick = self.pick
        snapshot_ids = [f"s{n}" for n in range(14)]
        run_ids = [f"run{n}" for n in range(25)]
        tables = [None, None, "orders", "products", "sellers", "other", *GOLD_TABLES]
        headers = ["a,b", "a,b", "b,a", "a,b,b", "a,B", "a,,b", "", None]
        manifest = [
            [snapshot_id, f"{name}.csv", pick(["A", "A", "B", None]), 1]
            + [pick([0, 10, 11, 20, 21, 100, None]), pick(headers), self.moment()]
            for snapshot_id in snapshot_ids[1:]
            for name in ["orders", "products", "category_translation", "extra"]
            if self.random.random() < 0.85
        ]
        statuses = [
            "started",
            "ended",
            "ended",
            "pending",
            "loaded",
            "loaded",
            "dq_rejected",
        ]
        load_events = [
            [
                event_id,
                pick(run_ids),
                pick(snapshot_ids),
                pick(["bronze", "silver", "gold", "other"]),
            ]
            + [pick(tables), pick(statuses * 2 + ["failed"]), pick([0, 10, 20, None])]
            + [pick(_COMMENTS), self.moment()]
            for event_id in range(220)
        ]
        check_events = [
            [event_id, pick([*run_ids, "unknown"]), pick(["orders", "sellers"])]
            + [
                pick(["not_empty", "cast_nulls_price", "castXnulls_"]),
                pick([True, True, False]),
            ]
            + [
                pick(["error", "warning", "warning"]),
                pick(_CHECK_DETAILS),
                self.moment(),
            ]
            for event_id in range(200)
        ]
        return {
            "file_manifest": manifest,
            "load_events": load_events + self.random.choices(load_events, k=40),
            "check_events": check_events + self.random.choices(check_events, k=40),
        }


def write_tables(output_dir: Path, tables: dict[str, list[list]]) -> str:
    """Write all twelve tables as Parquet files. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_dataset(output_dir: Path, seed: int) -> str:
    generator = _MarketDataGenerator(seed)
    tables = generator.raw_tables() | generator.history()
    for rows in tables.values():
        generator.random.shuffle(rows)
    return write_tables(output_dir, tables)
