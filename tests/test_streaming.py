"""Test streaming jobs with duplicates, late data and restarts. Malformed values are synthetic."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.shop import make_row
from tests.support import collect_sorted_rows
from tiermart.model import BRONZE, SOURCE_TABLES, stored_schema
from tiermart.operators.frames import create_local_df
from tiermart.sources.load_history import LOAD_EVENTS_SCHEMA
from tiermart.streaming.activity import RunActivity
from tiermart.streaming.feeds import read_csv_stream, read_parquet_stream
from tiermart.streaming.items import BronzeItemIngest, CategoryRevenue
from tiermart.streaming.orders import DailyOrders, OrderPayments, OrderState


def at(minutes):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_bronze_row(table, snapshot_id="one", minutes=0, **overrides):
    return [
        *make_row(table, **overrides),
        snapshot_id,
        "run",
        at(minutes),
        f"{table}.csv",
    ]


class FileStreamHarness:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = read_parquet_stream(spark, self.folder, schema)

    def land(self, *rows):
        create_local_df(self.spark, rows, self.schema).write.mode("append").parquet(
            self.folder
        )


@pytest.fixture
def feed(spark, tmp_path):
    return lambda table: FileStreamHarness(
        spark, tmp_path / table, stored_schema(BRONZE, table)
    )


@pytest.fixture
def job(spark, tmp_path):
    return lambda job_class: job_class(spark, str(tmp_path / "job"), state_partitions=2)


def delete_last_commit(tmp_path):
    """Delete the latest checkpoint commit to simulate a crash after writing the last batch."""
    (commits_dir,) = (tmp_path / "job" / "checkpoints").glob("*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ]:
        path.unlink(missing_ok=True)


def test_each_file_is_loaded_into_bronze_once(spark, tmp_path, job):
    table = SOURCE_TABLES["order_items"]
    ingest_job = job(BronzeItemIngest)
    folder = tmp_path / "inbox" / "_snapshot_id=007"
    folder.mkdir(parents=True)
    for name, record in {"a": "o1,1,p,s,,1.005,0", "b": ',"",p,s,,free,0'}.items():
        (folder / f"{name}.csv").write_text(
            f"{','.join(table.source_columns)}\n{record}\n"
        )
        ingest_job.start_loading(
            read_csv_stream(spark, str(folder.parent), table)
        ).awaitTermination()
        ingest_job.start_counting().awaitTermination()
    bronze_df = ingest_job.bronze()
    assert collect_sorted_rows(
        bronze_df, "order_id", "order_item_id", "_snapshot_id", "_source_file"
    ) == [
        (None, "", "007", "b.csv"),
        ("o1", "1", "007", "a.csv"),
    ]
    assert collect_sorted_rows(ingest_job.counts.read()) == [
        ("007", 2, 1, 1, Decimal("1.01"))
    ]


def test_mixed_line_endings_preserve_values_and_malformed_file_writes_nothing(
    spark, tmp_path, job
):
    table = SOURCE_TABLES["order_items"]
    ingest_job = job(BronzeItemIngest)
    folder = tmp_path / "inbox" / "_snapshot_id=1"
    folder.mkdir(parents=True)
    (folder / "sound.csv").write_bytes(
        b'header\r\n,,,,,,15.00\r\n,,,,,,\r\n,,,,,,"a\r\n\r"\n'
    )
    ingest_job.start_loading(
        read_csv_stream(spark, str(folder.parent), table)
    ).awaitTermination()
    (folder / "broken.csv").write_bytes(b'header\n,,,,,,1\n,,,,,,"2\n,,,,,,3\n')
    with pytest.raises(StreamingQueryException, match="broken.csv: record 2"):
        ingest_job.start_loading(
            read_csv_stream(spark, str(folder.parent), table)
        ).awaitTermination()
    assert collect_sorted_rows(ingest_job.bronze(), "freight_value") == [
        (None,),
        ("15.00",),
        ("a\r\n\r",),
    ]


def test_late_payment_batch_scans_only_hours_within_join_window(spark, job):
    join_job = job(OrderPayments)
    for batch_id, hour in enumerate([*range(19), 7]):
        batch_df = create_local_df(spark, [(at(60 * hour),)], "_inserted_at timestamp")
        candidates_df = join_job._store(batch_df, batch_id)
    assert collect_sorted_rows(candidates_df, "_batch") == [(6,), (7,), (8,), (19,)]
    assert len(candidates_df.inputFiles()) == 4


def test_out_of_order_row_only_updates_first_seen_at(feed, job):
    orders = feed("orders")
    state_job = job(OrderState)
    newer_row = make_bronze_row("orders", "two", 10, order_status=None)
    for row in (
        newer_row,
        make_bronze_row("orders"),
        make_bronze_row("orders", order_id=None),
    ):
        orders.land(row)
        state_job.start(orders.stream).awaitTermination()
    duration_expr = "timestampdiff(MINUTE, first_seen_at, last_seen_at)"
    assert collect_sorted_rows(
        state_job.states.read(), "snapshot_id", "order_status", duration_expr
    ) == [("two", None, 10)]


def test_duplicate_order_counts_once_per_day_but_extends_purchase_time_range(feed, job):
    orders = feed("orders")
    daily_job = job(DailyOrders)
    for purchase_ts in (
        "2023-01-01 10:00:00",
        "2023-01-01 08:00:00",
        "2021-05-05 01:00:00",
    ):
        orders.land(make_bronze_row("orders", order_purchase_timestamp=purchase_ts))
        daily_job.start(orders.stream).awaitTermination()
    hour_exprs = "hour(first_purchase_ts)", "hour(last_purchase_ts)"
    assert collect_sorted_rows(
        daily_job.days.read(), "purchase_date", "order_count", *hour_exprs
    ) == [
        (date(2021, 5, 5), 1, 1, 1),
        (date(2023, 1, 1), 1, 8, 10),
    ]


def test_payments_join_once_within_one_hour_regardless_of_arrival_order(
    tmp_path, feed, job
):
    orders = feed("orders")
    payments = feed("order_payments")
    join_job = job(OrderPayments)

    def make_payment(minutes, snapshot_id="one"):
        return make_bronze_row(
            "order_payments", snapshot_id, minutes, payment_sequential=str(minutes)
        )

    batches = [
        (payments, [make_payment(39), make_payment(40), make_payment(50, "two")]),
        (orders, [make_bronze_row("orders", minutes=100)]),
        (
            orders,
            [
                make_bronze_row("orders", minutes=100),
                make_bronze_row("orders", "three", 9000),
            ],
        ),
        (payments, [make_payment(160), make_payment(160), make_payment(161)]),
    ]
    for source, rows in batches:
        source.land(*rows)
        join_job.start(orders.stream, payments.stream).awaitTermination()
    delete_last_commit(tmp_path)
    join_job.start(orders.stream, payments.stream).awaitTermination()
    assert collect_sorted_rows(join_job.matches(), "payment_sequential") == [
        (40,),
        (160,),
    ]


def test_revenue_counts_duplicates_and_replayed_batches_once(
    spark, tmp_path, feed, job
):
    items = feed("order_items")
    revenue_job = job(CategoryRevenue)
    schema = "product_id string, product_category_name_en string"
    products = create_local_df(spark, [("p1", "toys")], schema)
    items.land(make_bronze_row("order_items"))
    revenue_job.start(items.stream, products).awaitTermination()
    items.land(
        make_bronze_row("order_items", price=" 99.9"),
        make_bronze_row("order_items", price="0.10"),
        make_bronze_row("order_items", product_id="unknown"),
    )
    revenue_job.start(items.stream, products).awaitTermination()
    delete_last_commit(tmp_path)
    revenue_job.start(items.stream, products).awaitTermination()
    assert collect_sorted_rows(revenue_job.totals.read()) == [
        ("one", None, 1, Decimal("114.90")),
        ("one", "toys", 2, Decimal("130.00")),
    ]


def test_late_event_merges_two_sessions(spark, tmp_path, job):
    events = FileStreamHarness(spark, tmp_path / "events", LOAD_EVENTS_SCHEMA)
    activity_job = job(RunActivity)

    def make_event(minutes, status):
        return [minutes, "run", "one", "gold", None, status, None, None, at(minutes)]

    events.land(make_event(0, "started"), make_event(60, "ended"))
    activity_job.start(events.stream).awaitTermination()
    assert collect_sorted_rows(activity_job.bursts(), "event_count", "ended") == [
        (1, False),
        (1, True),
    ]
    events.land(make_event(30, "loaded"), make_event(60, "ended"))
    activity_job.start(events.stream).awaitTermination()
    assert collect_sorted_rows(
        activity_job.bursts(), "event_count", "loaded_events", "ended"
    ) == [(3, 1, True)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
