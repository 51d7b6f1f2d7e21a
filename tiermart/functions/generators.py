"""SQL generator expressions that expand one row into multiple rows."""

from collections.abc import Iterable


def inline_rows(columns: str, rows: Iterable[str]) -> str:
    """Return SQL that emits one row per entry of `rows`, each listing values in `columns` order."""
    rows = list(rows)
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({columns})"
