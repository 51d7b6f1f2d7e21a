"""Tests for the gold star schema and its build and resume jobs."""

from datetime import date
from decimal import Decimal

import pytest

from tests.shop import FakeBronzeLayer, make_row
from tests.support import collect_sorted_rows
from tiermart.model import GOLD, GOLD_TABLES
from tiermart.plans import gold as gold_job
from tiermart.plans.gold import build_gold, resume_gold
from tiermart.plans.outcomes import NoInputError
from tiermart.plans.silver import build_silver
from tiermart.transforms import gold
from tiermart.transforms.orders import DELIVERY_METRICS


def test_single_sale_populates_all_gold_tables(spark, warehouse):
    build_silver(warehouse, bronze=FakeBronzeLayer(spark))
    run = build_gold(warehouse)
    assert (run.status, run.total_rows) == ("success", 5)
    gold_tables = warehouse.snapshot(GOLD, "first")
    order_date = date(2023, 1, 1)
    assert collect_sorted_rows(gold_tables["dim_dates"]) == [
        (order_date, 2023, 1, 1, "January", 52, 0, "Sunday", True, "2023-01")
    ]
    customers = collect_sorted_rows(
        gold_tables["dim_customers"], *GOLD_TABLES["dim_customers"].columns
    )
    assert customers == [("ana", "sao paulo", "SP", order_date, order_date, 1)]
    products = collect_sorted_rows(
        gold_tables["dim_products"], "product_category_name_en", "product_volume_cm3"
    )
    assert products == [("computers", 6000)]
    fact_columns = [
        "total_value",
        "payment_type",
        "payment_installments",
        "review_score",
    ]
    assert collect_sorted_rows(
        gold_tables["fact_order_items"], *fact_columns, *DELIVERY_METRICS
    ) == [(Decimal("114.90"), "credit_card", 3, 5, 2, -2, True)]
    checks_df = warehouse.ledger.check_events().filter(f"run_id = '{run.run_id}'")
    assert collect_sorted_rows(checks_df, "count(*)", "every(passed)") == [(31, True)]
    assert warehouse.ledger.lineage().filter("layer = 'gold'").count() == 10

    rerun = build_gold(warehouse)
    assert rerun.loads["dim_dates"].rows_inserted == 0
    assert [warehouse.table(GOLD, name).count() for name in GOLD_TABLES] == [1] * 5


def test_overflowing_table_fails_and_empty_tables_are_rejected(spark, warehouse):
    oversized_product = make_row("products", product_length_cm="2147483647")
    unmatched_customer = make_row("customers", customer_id="other")
    build_silver(
        warehouse,
        bronze=FakeBronzeLayer(
            spark, products=[oversized_product], customers=[unmatched_customer]
        ),
    )
    run = build_gold(warehouse)
    assert (run.status, run.tables("failed")) == ("failed", ["dim_products"])
    assert run.tables("dq_rejected") == ["dim_customers", "fact_order_items"]
    assert run.cross_checks == []


def test_build_gold_raises_when_only_silver_run_failed(spark, warehouse):
    build_silver(
        warehouse, bronze=FakeBronzeLayer(spark, orders=[make_row("orders")] * 2)
    )
    with pytest.raises(NoInputError):
        build_gold(warehouse)


def test_resume_overwrites_written_but_unrecorded_table(spark, warehouse, monkeypatch):
    build_silver(warehouse, bronze=FakeBronzeLayer(spark))
    original_prepare = gold_job.prepare_gold_table

    def exit_after_products(run, silver, name):
        load = original_prepare(run, silver, name)
        if name == "dim_products":
            raise SystemExit
        return load

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(gold_job, "prepare_gold_table", exit_after_products)
        build_gold(warehouse, run_id="stopped")
    resumed_run = resume_gold(warehouse, "stopped")
    assert resumed_run.status == "success"
    actions = [
        resumed_run.action(name)
        for name in ("dim_sellers", "dim_products", "fact_order_items")
    ]
    assert actions == ["skipped", "retried", "started"]
    assert [df.count() for df in warehouse.snapshot(GOLD, "first").values()] == [1] * 5


def test_dim_customers_has_one_row_per_customer_with_latest_address(spark):
    latest_order = make_row(
        "orders", order_id="o2", customer_id="c2", order_purchase_timestamp="2023-03-01"
    )
    updated_customer = make_row(
        "customers", customer_id="c2", customer_city="rio", customer_state="rj"
    )
    bronze = FakeBronzeLayer(
        spark,
        orders=[latest_order, make_row("orders")],
        customers=[updated_customer, make_row("customers")],
    )
    assert collect_sorted_rows(gold.dim_customers(bronze.clean())) == [
        ("ana", "rio", "RJ", date(2023, 1, 1), date(2023, 3, 1), 2)
    ]


def test_payment_type_uses_largest_payment_and_top_type_uses_largest_total(spark):
    payments = [
        ["o1", "1", "voucher", "1", "40"],
        ["o1", "2", "voucher", "6", "40"],
        ["o1", "3", "credit_card", "3", "50"],
    ]
    silver = FakeBronzeLayer(spark, order_payments=payments).clean()
    fact_df = gold.fact_order_items(silver)
    assert collect_sorted_rows(fact_df, "payment_type", "payment_installments") == [
        ("credit_card", 6)
    ]
    top_type_df = gold.fact_payments(silver).filter("is_top_type")
    assert collect_sorted_rows(top_type_df, "payment_type") == [("voucher",)] * 2


def test_afternoon_delivery_on_estimated_date_is_late_with_zero_delay_days(spark):
    orders = [make_row("orders", order_delivered_customer_date="2023-01-05 14:00:00")]
    fact_df = gold.fact_order_items(FakeBronzeLayer(spark, orders=orders).clean())
    assert collect_sorted_rows(fact_df, *DELIVERY_METRICS) == [(4, 0, False)]


def test_fact_row_requires_order_but_not_payment_or_review(spark):
    items = [make_row("order_items"), make_row("order_items", order_id="gone")]
    bronze = FakeBronzeLayer(
        spark, order_items=items, order_payments=[], order_reviews=[]
    )
    fact_df = gold.fact_order_items(bronze.clean())
    assert collect_sorted_rows(fact_df, "order_id", "payment_type", "review_score") == [
        ("o1", None, None)
    ]
