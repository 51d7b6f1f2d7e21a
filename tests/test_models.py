"""Tests for model accuracy on holdout data and behaviour on edge cases or empty training sets."""

from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from itertools import permutations
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.shop import FakeBronzeLayer
from tests.shop import make_row as shop_row
from tests.support import expected_rows, collect_sorted_rows
from tiermart.learning import categories, queries, recommendations
from tiermart.learning.demand import forecast_category_demand
from tiermart.learning.late_delivery import predict_late_delivery_risk
from tiermart.model import SOURCE_TABLES
from tiermart.operators.frames import create_local_df
from tiermart.transforms.silver import load_latest_clean_tables

# Per model: the reference query for the rows it must score, and a predicate each row must satisfy.
COVERAGE = {
    queries.late_delivery_model: ("orders_to_score", "late_risk BETWEEN 0 AND 1"),
    queries.freight_model: ("items_to_quote", "predicted_freight BETWEEN 0 AND 1e10"),
    queries.review_text_model: ("reviews_to_score", "unhappy_risk BETWEEN 0 AND 1"),
    queries.category_imputation: (
        "products_to_categorize",
        "trim(predicted_category) != ''",
    ),
    queries.customer_segments: ("buyers_to_segment", "segment BETWEEN 0 AND 4"),
    queries.category_demand_forecast: (
        "weeks_to_forecast",
        "forecast_units BETWEEN 0 AND 1e10",
    ),
}


def roc_auc(df, score_col, label_col):
    labeled_pdf = df.where(F.col(label_col).isNotNull()).toPandas()
    is_positive = labeled_pdf[label_col].astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (
        labeled_pdf[score_col].rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


def get_products_by_customer(data_dir, is_training):
    """Return each customer's distinct products in the training or holdout split, latest first."""
    products_by_customer = defaultdict(dict)
    for row in expected_rows("purchases_latest_first", data_dir):
        if row["is_training"] == is_training:
            products_by_customer[row["customer_unique_id"]][row["product_id"]] = None
    return defaultdict(
        set,
        {
            customer: products.keys()
            for customer, products in products_by_customer.items()
        },
    )


@pytest.mark.parametrize("model", COVERAGE, ids=lambda model: model.__name__)
def test_model_returns_valid_prediction_for_every_row(spark, model, data_dir):
    reference_query, condition = COVERAGE[model]
    expected = Counter(
        tuple(row.items()) for row in expected_rows(reference_query, data_dir)
    )
    predictions = (
        model(spark, data_dir).selectExpr("*", f"{condition} AS usable").collect()
    )
    columns = [name for name, _ in next(iter(expected), ())]
    assert (
        Counter(tuple((name, row[name]) for name in columns) for row in predictions)
        == expected
    )
    assert all(row.usable for row in predictions)


def test_late_delivery_model_meets_auc_threshold(spark, large_dir):
    predictions_df = queries.late_delivery_model(spark, large_dir)
    assert roc_auc(predictions_df, "late_risk", "was_late") >= 0.8


def test_late_delivery_model_has_no_target_leakage(spark, small_dir):
    silver = load_latest_clean_tables(spark, small_dir, SOURCE_TABLES)
    outcome_columns = [
        "order_status",
        "order_approved_at",
        "delivered_carrier_at",
        "delivered_customer_at",
    ]
    is_training = F.col("order_purchase_ts") < queries.TRAINING_CUTOFF
    masked_columns = {
        name: F.when(is_training, F.col(name)) for name in outcome_columns
    }
    masked_silver = silver | {"orders": silver["orders"].withColumns(masked_columns)}
    original_scores, masked_scores = (
        dict(
            collect_sorted_rows(
                predict_late_delivery_risk(tables, queries.TRAINING_CUTOFF),
                "order_id",
                "late_risk",
            )
        )
        for tables in (silver, masked_silver)
    )
    assert masked_scores == pytest.approx(original_scores, abs=1e-6)


def test_freight_model_beats_median_baseline(spark, large_dir):
    purchases = expected_rows("purchases_latest_first", large_dir)
    median_freight = median(
        row["freight_value"] for row in purchases if row["is_training"]
    )
    predictions = "predicted_freight", median_freight
    mae_exprs = [
        f"avg(abs({prediction} - double(freight_value)))" for prediction in predictions
    ]
    model_mae, baseline_mae = (
        queries.freight_model(spark, large_dir).selectExpr(*mae_exprs).first()
    )
    assert model_mae <= 0.7 * baseline_mae


def test_review_text_model_meets_auc_threshold(spark, large_dir):
    predictions_df = queries.review_text_model(spark, large_dir)
    assert roc_auc(predictions_df, "unhappy_risk", "is_unhappy") >= 0.8


def test_category_imputation_beats_majority_class_baseline(spark, large_dir):
    predictions_df = queries.category_imputation(spark, large_dir)
    holdout_rows = predictions_df.dropna(subset="true_category").collect()
    correct_count = sum(
        row.predicted_category == row.true_category for row in holdout_rows
    )
    majority_count = max(Counter(row.true_category for row in holdout_rows).values())
    assert (correct_count - majority_count) / len(holdout_rows) >= 0.25


def test_category_imputation_is_independent_of_page_size(spark, small_dir, monkeypatch):
    expected = collect_sorted_rows(queries.category_imputation(spark, small_dir))
    monkeypatch.setattr(categories, "CATEGORIES_PER_PAGE", 3)
    monkeypatch.setattr(categories, "MAX_BROADCAST_CATEGORIES", 3)
    assert (
        collect_sorted_rows(queries.category_imputation(spark, small_dir)) == expected
    )


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_segmentation_converges_to_compact_clusters(spark, request, folder):
    segments_pdf = queries.customer_segments(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    spend = segments_pdf.monetary.astype(float).clip(lower=0)
    features = np.column_stack(
        [segments_pdf.recency_days, np.log1p(segments_pdf.frequency), np.log1p(spend)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segment = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segment == segments_pdf.segment).mean() >= 0.95
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    train_products = get_products_by_customer(large_dir, True)
    holdout_products = get_products_by_customer(large_dir, False)
    buyer_counts = Counter(
        product for products in train_products.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommended_products = defaultdict(set)
    for row in queries.product_recommendations(spark, large_dir).collect():
        recommended_products[row.customer_unique_id].add(row.product_id)

    model_hits = baseline_hits = 0
    for customer, products in train_products.items():
        assert len(recommended_products[customer] - products) == 5
        baseline_products = [
            p for p in best_sellers[: len(products) + 5] if p not in products
        ][:5]
        model_hits += bool(holdout_products[customer] & recommended_products[customer])
        baseline_hits += bool(holdout_products[customer] & set(baseline_products))
    assert model_hits >= 1.5 * baseline_hits


def brute_force_recommendations(products_by_customer):
    """Return each customer's top five recommendations by exhaustive pair counting and scoring."""
    antecedents = {
        customer: [None, *products]
        for customer, products in products_by_customer.items()
    }
    antecedent_counts = Counter()
    pair_counts = defaultdict(Counter)
    for customer, products in products_by_customer.items():
        antecedent_counts.update(antecedents[customer])
        pair_counts[None].update(products)
        for antecedent, consequent in permutations(products, 2):
            pair_counts[antecedent][consequent] += 1

    def score(customer, product):
        return max(
            pair_counts[antecedent][product]
            / (antecedent_counts[antecedent] + recommendations.PRIOR_CUSTOMERS)
            for antecedent in antecedents[customer]
            if antecedent is None
            or pair_counts[antecedent][product] >= recommendations.MIN_BUYERS
        )

    expected = []
    for customer, products in products_by_customer.items():
        ranked = sorted(
            (-score(customer, candidate), candidate)
            for candidate in pair_counts[None].keys() - products
        )
        expected += [
            (customer, rank, candidate, -s)
            for rank, (s, candidate) in enumerate(ranked[:5], start=1)
        ]
    return sorted(expected)


def make_purchases_df(spark, products_by_customer):
    rows = [
        (customer, product)
        for customer, products in products_by_customer.items()
        for product in products
    ]
    purchases_df = create_local_df(
        spark, rows, "customer_unique_id string, product_id string"
    )
    return purchases_df.selectExpr("*", "TIMESTAMP '2023-01-01' AS order_purchase_ts")


def test_recommendations_match_brute_force(spark, data_dir):
    expected = brute_force_recommendations(get_products_by_customer(data_dir, True))
    assert (
        collect_sorted_rows(queries.product_recommendations(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize("size", [7, 300])
def test_first_and_last_products_in_large_basket_form_association_rule(spark, size):
    basket = [f"p{n:03d}" for n in range(size)]
    products_by_customer = {
        "ann": basket,
        "bo": basket,
        "cy": basket[-1:],
        "di": ["other"],
    }
    recommendations_df = recommendations.recommend_products(
        make_purchases_df(spark, products_by_customer)
    )
    top_row = recommendations_df.where(
        "customer_unique_id = 'cy' AND place = 1"
    ).first()
    assert (top_row.product_id, top_row.score) == (
        basket[0],
        2 / (3 + recommendations.PRIOR_CUSTOMERS),
    )


@pytest.mark.parametrize("small_basket", [0, 3])
def test_large_basket_optimization_matches_brute_force(spark, small_basket):
    rng = np.random.default_rng(0)
    sizes = [70, 60, 50, 8, *[1, 2, 3] * 12]
    products_by_customer = {
        f"person{i}": {f"p{n}" for n in rng.choice(80, size, replace=False)}
        for i, size in enumerate(sizes)
    }
    recommendations_df = recommendations.recommend_products(
        make_purchases_df(spark, products_by_customer), small_basket=small_basket
    )
    assert collect_sorted_rows(recommendations_df) == brute_force_recommendations(
        products_by_customer
    )


def test_association_rules_use_full_purchase_history(spark):
    histories = {
        "ann": ["tent", "pegs", *(f"a{n}" for n in range(20))],
        "bo": ["tent", "pegs", *(f"b{n}" for n in range(20))],
        "cy": ["tent", *(f"c{n}" for n in range(20))],
        **{f"other{n}": [f"hit{n % 6}"] for n in range(30)},
    }
    rows = [
        (customer, product, datetime(2023, 1, 1 + day, tzinfo=UTC))
        for customer, products in histories.items()
        for day, product in enumerate(products)
    ]
    schema = "customer_unique_id string, product_id string, order_purchase_ts timestamp"
    recommendations_df = recommendations.recommend_products(
        create_local_df(spark, rows, schema)
    )
    assert (
        recommendations_df.where("customer_unique_id = 'cy' AND place = 1")
        .first()
        .product_id
        == "pegs"
    )


def test_forecast_uses_three_year_old_sales(spark):
    def forecast(extra_old_sales: int) -> float:
        week_offsets = [*range(1, 157), *[156] * extra_old_sales]
        order_dates = [
            date(2024, 4, 1) - timedelta(weeks=offset) for offset in week_offsets
        ]
        orders = [
            shop_row(
                "orders", order_id=str(i), order_purchase_timestamp=str(order_date)
            )
            for i, order_date in enumerate(order_dates)
        ]
        items = [
            shop_row("order_items", order_id=str(n)) for n in range(len(order_dates))
        ]
        silver = FakeBronzeLayer(spark, orders=orders, order_items=items).clean()
        return (
            forecast_category_demand(silver, date(2024, 4, 1), weeks=1)
            .first()
            .forecast_units
        )

    assert forecast(0) == pytest.approx(1) and forecast(50) != pytest.approx(1, abs=0.5)


def test_recommends_remaining_products_when_customer_bought_most_of_catalog(spark):
    purchases_df = spark.range(3 * 100_000).selectExpr(
        "string(id % 3) AS customer_unique_id",
        "string(id DIV 3 + id % 3) AS product_id",
        "TIMESTAMP '2023-01-01' AS order_purchase_ts",
    )
    assert collect_sorted_rows(
        recommendations.recommend_products(purchases_df),
        "customer_unique_id",
        "product_id",
    ) == [
        ("0", "100000"),
        ("0", "100001"),
        ("1", "0"),
        ("1", "100001"),
        ("2", "0"),
        ("2", "1"),
    ]


def test_forecast_beats_historical_mean_baseline(spark, large_dir):
    averages = expected_rows("average_weekly_units", large_dir)
    mean_units = {row["category"]: row["units"] for row in averages}
    forecasts = queries.category_demand_forecast(spark, large_dir).collect()
    model_error = sum(abs(row.forecast_units - row.actual_units) for row in forecasts)
    assert model_error <= 0.9 * sum(
        abs(mean_units[row.category] - row.actual_units) for row in forecasts
    )
