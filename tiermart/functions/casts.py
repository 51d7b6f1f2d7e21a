"""Safe casts from raw strings: values are parsed strictly or become null, without raising.

Spark's built-in casts are too permissive for a warehouse. They parse '17:45:00' as today, '2023' as
a date and 'NaN' or '1.5d' as numbers, so every cast here first validates the input format.
"""

from tiermart.model import SPARK_TYPES

_INTEGER_PATTERN = r"[+-]?\d++"
_FIXED_POINT_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_FLOATING_POINT_PATTERN = rf"{_FIXED_POINT_PATTERN}(?:[eE][+-]?\d++)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?"


def _matches_pattern(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'^\s*+{pattern}\s*+\z'"


def _cast_if_matches(column: str, pattern: str, spark_type: str) -> str:
    return f"if({_matches_pattern(column, pattern)}, try_cast({column} AS {spark_type}), NULL)"


def _cast_double(column: str) -> str:
    number = f"try_cast({column} AS double)"
    is_finite = f"{_matches_pattern(column, _FLOATING_POINT_PATTERN)} AND abs({number}) < double('Infinity')"
    return f"if({is_finite}, {number}, NULL)"


def _cast_money(column: str) -> str:
    # Range-check scientific notation as a double first: '1e-999999999' has a billion decimals.
    amount = f"try_cast({column} AS {SPARK_TYPES['money']})"
    magnitude = f"abs(try_cast({column} AS double))"
    return (
        f"CASE WHEN {_matches_pattern(column, _FIXED_POINT_PATTERN)} THEN {amount} "
        f"WHEN NOT {_matches_pattern(column, _FLOATING_POINT_PATTERN)} THEN NULL "
        f"WHEN {magnitude} < 1e-3 THEN 0 WHEN {magnitude} < 1e11 THEN {amount} END"
    )


def safe_cast(column: str, kind: str) -> str:
    """Return SQL that casts the string `column` to the logical type `kind`.

    ASCII whitespace around numbers and timestamps is ignored. Money is rounded half away from zero
    to cents. Timestamps without an offset use the session time zone. State codes are trimmed and
    uppercased.
    """
    match kind:
        case "text":
            return column
        case "state":
            return f"upper(trim({column}))"
        case "int" | "smallint":
            return _cast_if_matches(column, _INTEGER_PATTERN, kind)
        case "double":
            return _cast_double(column)
        case "money":
            return _cast_money(column)
        case "time":
            return _cast_if_matches(
                column, f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?", "timestamp"
            )
    raise ValueError(f"text cannot be read as {kind}")


def is_not_blank(column: str) -> str:
    """Return a SQL predicate that is true unless `column` is null, empty or only spaces."""
    return f"coalesce(trim({column}) != '', false)"


def is_cast_failure(column: str, kind: str) -> str:
    """Return a SQL predicate that is true when `safe_cast` turns a non-blank value into null."""
    return f"({is_not_blank(column)} AND ({safe_cast(column, kind)}) IS NULL)"
