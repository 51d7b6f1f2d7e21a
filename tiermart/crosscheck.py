"""Independent statements, in DuckDB's SQL, of what the queries return. Tests compare the two.

A query's statement is the file `sql/<query name>.sql` beside its code. It may use the relations
of `sources/sql/clean_rows.sql`, the casts below, and the statements that it says it builds on.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_DEPENDENCY_PATTERN = re.compile(r"^-- Builds on: (.+)$", re.MULTILINE)


def _extract_trimmed_sql(pattern: str, group: int = 1) -> str:
    return f"regexp_extract(@, '^[[:space:]]*{pattern}[[:space:]]*$', {group})"


_INTEGER_SQL = _extract_trimmed_sql(r"([+-]?\d+)")
_NUMBER_SQL = _extract_trimmed_sql(r"([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)")
_DOUBLE_SQL = f"try_cast({_NUMBER_SQL} AS DOUBLE)"
_DATE_SQL = _extract_trimmed_sql(r"(\d{4}-\d\d-\d\d)")
_TIMESTAMP_PATTERN = (
    r"(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:Z|([+-]\d\d:[0-5]\d))?"
)
_LOCAL_TIMESTAMP_SQL = (
    f"try_cast({_DATE_SQL} || {_extract_trimmed_sql(_TIMESTAMP_PATTERN)} AS TIMESTAMP)"
)
_UTC_OFFSET_SQL = f"coalesce(try_cast(ltrim({_extract_trimmed_sql(_TIMESTAMP_PATTERN, 2)}, '+') AS INTERVAL), INTERVAL 0 HOUR)"

# What `as_<kind>(column)` stands for in a statement, with @ for the column.
CAST_TEMPLATES = {
    "as_int": f"try_cast({_INTEGER_SQL} AS INT)",
    "as_double": f"if(isfinite({_DOUBLE_SQL}), {_DOUBLE_SQL}, NULL)",
    "as_money": f"try_cast({_NUMBER_SQL} AS DECIMAL(12, 2))",
    "as_time": f"if(year({_LOCAL_TIMESTAMP_SQL}) >= 1, {_LOCAL_TIMESTAMP_SQL} - {_UTC_OFFSET_SQL}, NULL)",
    "as_state": "upper(trim(@, ' '))",
}
_CAST_CALL_PATTERN = re.compile(rf"\b({'|'.join(CAST_TEMPLATES)})\((\w+)\)")


def _load_with_dependencies(name: str, folders: list[Path]) -> dict[str, str]:
    """A statement and those it builds on, directly or not, each after the ones it needs."""
    text = next(
        filter(Path.exists, (folder / f"{name}.sql" for folder in folders))
    ).read_text()
    found = {}
    for needed in _DEPENDENCY_PATTERN.findall(text):
        for other in needed.split(", "):
            found |= _load_with_dependencies(other, folders)
    return found | {name: text}


def build_statement(name: str, folder: Path = _PACKAGE_DIR) -> str:
    """The named statement, made self-contained so that it needs only the stored tables as views."""
    shared = (_PACKAGE_DIR / "sources" / "sql" / "clean_rows.sql").read_text().rstrip()
    parts = _load_with_dependencies(name, [folder, *_PACKAGE_DIR.glob("*/sql")])
    named = "".join(f",\n{part} AS (\n{text})" for part, text in parts.items())
    return _CAST_CALL_PATTERN.sub(
        lambda call: CAST_TEMPLATES[call[1]].replace("@", call[2]),
        f"{shared}{named}\nSELECT * FROM {name}",
    )


def expected_sql(query: Callable) -> str | None:
    """The statement for a query function; None if its result is not fixed."""
    folder = Path(inspect.getfile(query)).parent / "sql"
    name = query.__name__
    return build_statement(name, folder) if (folder / f"{name}.sql").exists() else None
