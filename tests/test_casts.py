"""Test the input formats accepted by each cast type. The malformed inputs are synthetic."""

from decimal import Decimal

import pytest

from tiermart.functions.casts import is_cast_failure, safe_cast
from tiermart.operators.frames import create_local_df

VALID_INPUTS = {
    "int": {
        " 7 ": 7,
        "+3": 3,
        "\t-0012\n": -12,
        "2147483647": 2**31 - 1,
        "0" * 30 + "1": 1,
    },
    "smallint": {"5": 5, "-32768": -32768},
    "double": {"-23.55": -23.55, ".5": 0.5, "7.": 7.0, " 1E3 ": 1000.0, "1e-400": 0.0},
    "money": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1." + "4" * 60: Decimal("1.44"),
        "1.005e0": Decimal("1.01"),
        "5e-3": Decimal("0.01"),
        "1e-999999999": Decimal("0.00"),
        "0e400": Decimal("0.00"),
        "9999999999.99": Decimal("9999999999.99"),
    },
    "state": {" sp ": "SP", "\tsp": "\tSP", "unknown": "UNKNOWN", "": ""},
    "text": {" As Is ": " As Is ", "": ""},
}

TIMESTAMP_CASES = {
    "2023-01-01": "2023-01-01 00:00:00",
    " 2023-01-01 10:00:00\n": "2023-01-01 10:00:00",
    "2023-01-01T10:00:00-03:00": "2023-01-01 13:00:00",
    "2024-02-29T23:59:59.123456Z": "2024-02-29 23:59:59.123456",
    "0001-01-01": "0001-01-01 00:00:00",
}

INVALID_INPUTS = {
    "int": [
        "1.0",
        "1e3",
        "2147483648",
        "0x1F",
        "1_000",
        "3x",
        "+",
        "１",
        "\x011",
        "\t",
    ],
    "smallint": ["32768", "4.5"],
    "double": ["NaN", "inf", "Infinity", "1e400", "1.5d", "0x1p3", "-21,40", "."],
    "money": [
        "10000000000",
        "9999999999.995",
        "1e999999999",
        "1,5",
        "$ 12.00",
        "NaN",
        "1e",
    ],
    "time": [
        "2023",
        "2023-01",
        "10:00:00",
        "2023-1-1",
        "2023-02-30",
        "0000-01-01",
        "2023-01-01 10:00",
        "2023-01-01 24:00:00",
        "2023-01-01 10:00:60",
        "2023-01-01 10:00:00.1234567",
        "2023-01-01 10:00:00 UTC",
        "2023-01-01Z",
        "now",
    ],
}


def evaluate_expression(spark, expression, raw_values):
    df = create_local_df(spark, [(value,) for value in raw_values], "raw string")
    return dict(df.selectExpr("raw", expression).collect())


@pytest.mark.parametrize("kind", VALID_INPUTS)
def test_casts_valid_inputs(spark, kind):
    assert (
        evaluate_expression(spark, safe_cast("raw", kind), VALID_INPUTS[kind])
        == VALID_INPUTS[kind]
    )


def test_casts_valid_timestamps(spark):
    assert (
        evaluate_expression(
            spark, f"string({safe_cast('raw', 'time')})", TIMESTAMP_CASES
        )
        == TIMESTAMP_CASES
    )


@pytest.mark.parametrize("kind", INVALID_INPUTS)
def test_invalid_inputs_become_null_and_blanks_are_not_cast_failures(spark, kind):
    blanks = [None, "", "   "]
    raw_values = INVALID_INPUTS[kind] + blanks
    assert evaluate_expression(
        spark, safe_cast("raw", kind), raw_values
    ) == dict.fromkeys(raw_values)
    expected_failures = {value: value not in blanks for value in raw_values}
    assert (
        evaluate_expression(spark, is_cast_failure("raw", kind), raw_values)
        == expected_failures
    )


def test_rejects_unknown_cast_type():
    with pytest.raises(ValueError):
        safe_cast("raw", "boolean")
