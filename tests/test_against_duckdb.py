"""Test every deterministic query against its independent DuckDB reference SQL."""

import inspect

import pytest

from tests.support import assert_matches_duckdb
from tiermart.audit import queries as audit
from tiermart.crosscheck import expected_sql
from tiermart.history import queries as history
from tiermart.marts import queries as marts
from tiermart.plans import queries as plans
from tiermart.quality import queries as quality
from tiermart.quality import spot_checks
from tiermart.transforms import queries as transforms

QUERIES_WITH_REFERENCE_SQL = [
    function
    for module in (transforms, quality, spot_checks, audit, history, marts, plans)
    for _, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and expected_sql(function)
]


@pytest.mark.parametrize(
    "query", QUERIES_WITH_REFERENCE_SQL, ids=lambda query: query.__name__
)
def test_query_matches_duckdb(spark, query, data_dirs):
    assert_matches_duckdb(spark, query, data_dirs)


@pytest.mark.parametrize(
    "query",
    [
        transforms.fact_order_items,
        marts.product_abc_classes,
        marts.seller_scorecard,
        marts.repeat_purchase_gaps,
        marts.sellers_within_reach,
        audit.effective_snapshot,
        plans.silver_quarantine_build,
    ],
    ids=lambda query: query.__name__,
)
def test_result_does_not_depend_on_session_settings(spark, settings, query, odd_dir):
    settings(
        {
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_matches_duckdb(spark, query, [odd_dir])
