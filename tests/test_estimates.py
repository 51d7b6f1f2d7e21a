"""Tests that approximate queries stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import expected_rows
from tiermart.marts import queries


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Use the large dataset in place of the small one, as sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def test_distinct_buyers(spark, data_dir):
    exact_rows = expected_rows("exact_distinct_buyers", data_dir)
    estimates = queries.approx_distinct_buyers(spark, data_dir).collect()
    expected_by_key = {(row["category"], row["period"]): row for row in exact_rows}
    assert len(estimates) == len(expected_by_key)
    for estimate in estimates:
        expected = expected_by_key[estimate.category, estimate.period]
        assert estimate.item_count == expected["items"]
        assert estimate.buyer_estimate == pytest.approx(
            expected["buyers"], rel=0.05, abs=2
        )


def test_delivery_percentiles(spark, data_dir):
    exact_rows = expected_rows("sorted_delivery_times", data_dir)
    estimates = queries.approx_delivery_percentiles(spark, data_dir).collect()
    durations_by_key = {
        (row["customer_state"], row["year_month"]): row["durations"]
        for row in exact_rows
    }
    assert len(estimates) == len(durations_by_key)
    for state, month, order_count, *percentiles in estimates:
        durations = durations_by_key[state, month]
        assert order_count == len(durations) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in durations
            assert bisect_left(durations, value) / order_count <= quantile + 0.005
            assert bisect_right(durations, value) / order_count >= quantile - 0.005


def test_hot_keys(spark, data_dir):
    exact_rows = expected_rows("exact_key_counts", data_dir)
    estimates_by_key = {
        row[:3]: row for row in queries.approx_hot_keys(spark, data_dir).collect()
    }
    for expected in exact_rows:
        estimate = estimates_by_key.pop(
            (expected["_snapshot_id"], expected["name"], expected["value"]), None
        )
        total_rows = expected["row_count"]
        if estimate is None:
            assert expected["held"] < 0.005 * total_rows
        else:
            assert (
                expected["held"] >= 0.0025 * total_rows
                and estimate.snapshot_rows == total_rows
            )
            assert abs(estimate.row_estimate - expected["held"]) <= 0.0025 * total_rows
    assert not estimates_by_key
