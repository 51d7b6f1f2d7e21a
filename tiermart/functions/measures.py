"""SQL aggregate and date expressions shared across reports."""


def sum_money(amount: str) -> str:
    """Return SQL for an exact sum, with enough precision for ten billion maximum-value amounts."""
    return f"CAST(sum({amount}) AS decimal(22,2))"


def weighted_mean(value: str, weight: str) -> str:
    """Return SQL for the weighted mean of non-null values, which is null if there are none."""
    return f"try_divide(sum({value} * {weight}), sum(if({value} IS NULL, 0, {weight})))"


def year_month(timestamp: str) -> str:
    """Return SQL that formats a date or timestamp as yyyy-MM."""
    return f"date_format({timestamp}, 'yyyy-MM')"


def epoch_day(timestamp: str) -> str:
    """Return SQL that converts a timestamp's date to days since 1970-01-01."""
    return f"unix_date(to_date({timestamp}))"
