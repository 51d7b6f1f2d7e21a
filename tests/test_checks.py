"""Test each type of data quality check with passing and failing rows."""

import json

import pytest

from tiermart.operators.frames import create_local_df
from tiermart.quality import checks
from tiermart.quality.checks import ERROR, ROW_COUNT, ForeignKey, evaluate


def kept(min_ratio, source_row_count):
    return checks.min_row_ratio(
        "kept", ERROR, min_ratio, source_rows=str(source_row_count), rows=ROW_COUNT
    )


@pytest.mark.parametrize(
    ("check", "rows", "observed", "passed"),
    [
        (checks.not_empty(), [(1, 1, 1)], 1, True),
        (checks.not_empty(), [], 0, False),
        (checks.row_count(2), [(1, 1, 1)] * 2, 2, True),
        (checks.row_count(3), [(1, 1, 1)] * 2, 2, False),
        (checks.row_count(None), [], 0, True),
        (checks.has_columns(["a"], ["a", "extra"]), [], 0, True),
        (checks.has_columns(["a", "it's gone"], ["a"]), [], 1, False),
        (checks.key_filled("a"), [(1, None, 1)], 0, True),
        (checks.key_filled("b"), [(1, None, 1)], 1, False),
        (checks.key_unique(["a"]), [(1, 1, 1)] * 4, 3, False),
        (checks.key_unique(["a"]), [(None, 1, 1)], 1, False),
        (checks.key_unique(["a", "b"]), [(1, None, 1), (1, 2, 1)], 0, True),
        (checks.key_unique(["a", "b"]), [(1, None, 1), (1, None, 2)], 1, False),
        (kept(0.5, 2), [(1, 1, 1)], 2, True),
        (kept(0.5, 3), [(1, 1, 1)], 3, False),
        (kept(0.5, 0), [(1, 1, 1)], 0, False),
        (checks.in_range("a", ">= 0", ERROR), [(0, 1, 1), (None, 1, 1)], 0, True),
        (
            checks.in_range("a", "BETWEEN 1 AND 5", ERROR),
            [(0, 1, 1), (6, 1, 1)],
            2,
            False,
        ),
        (checks.in_time_order(["a", "b", "c"]), [(3, None, 1), (1, 1, 1)], 0, True),
        (checks.in_time_order(["a", "b", "c"]), [(3, 2, 1)], 1, False),
        (
            checks.derived_not_null("t", "c", ["a", "b"], "s"),
            [(1, None, None), (1, 1, 1)],
            0,
            True,
        ),
        (checks.derived_not_null("t", "c", ["a", "b"], "s"), [(1, 1, None)], 1, False),
    ],
)
def test_check_reports_observed_value_and_status(spark, check, rows, observed, passed):
    (result,) = evaluate(
        create_local_df(spark, rows, "a int, b int, c int"), "t", [check]
    ).collect()
    assert (result.observed, result.passed) == (observed, passed)
    assert list(json.loads(result.details)) == list(check.details)


def test_orphan_count_includes_duplicate_and_null_keys(spark):
    child_df = create_local_df(spark, [("a",), ("b",), ("b",), (None,)], "link string")
    parent_df = create_local_df(spark, [("a",), ("a",), (None,)], "id string")
    foreign_key = ForeignKey("child", "link", "parent", "id", ERROR)
    result = checks.integrity_results(
        {"child": child_df, "parent": parent_df}, {"linked": foreign_key}
    ).first()
    assert (result.table_name, result.observed, result.passed) == ("child", 3, False)
