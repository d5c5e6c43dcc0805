"""DuckDB SQL reference implementations that the tests compare job output against.

Each `sql/<name>.sql` file next to the plans contains one SELECT. It references raw tables and other queries by
name, and may use the three text macros below, as in `@number(value_text)`.
"""

import re
from functools import cache
from pathlib import Path

_TRIM_SQL = "trim({0}, ' ' || chr(9) || chr(10) || chr(13) || chr(160))"
_CLEAN_NUMBER_SQL = _TRIM_SQL.format("replace(replace({0}, ',', ''), '%', '')")
_SQL_MACROS = {
    "trim": _TRIM_SQL,
    "number": (
        rf"(CASE WHEN regexp_full_match({_CLEAN_NUMBER_SQL}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({_CLEAN_NUMBER_SQL} AS DOUBLE)) THEN TRY_CAST({_CLEAN_NUMBER_SQL} AS DOUBLE) END)"
    ),
    "plain_basis": (
        r"(CASE WHEN regexp_full_match({0}, '연결|(IFRS|GAAP)( ?연결|\(연결\))') THEN '연결' "
        r"WHEN regexp_full_match({0}, '별도|개별|IFRS( ?별도|\(별도\))|(IFRS|GAAP)( ?개별|\(개별\))') THEN '개별' END)"
    ),
}


@cache
def _load_queries() -> dict[str, str]:
    files = Path(__file__).parent.parent.glob("**/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> list[str]:
    """Return the names of all reference queries, including intermediate ones."""
    return sorted(_load_queries())


def query(name: str) -> str:
    """Build a single SQL statement that computes `name` from the raw tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_queries()[cte_name]})"
        for cte_name in _dependency_order(name)
    )
    return re.sub(
        r"@(\w+)\(([^()]+)\)",
        lambda match: _SQL_MACROS[match[1]].format(match[2]),
        f"WITH {ctes}\nSELECT * FROM {name}",
    )


def _dependency_order(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name` itself."""
    dependencies = [
        ref
        for ref in re.findall(r"(?:FROM|JOIN)\s+(\w+)", _load_queries()[name])
        if ref in _load_queries()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dependency in dependencies
                    for cte_name in _dependency_order(dependency)
                ),
                name,
            ]
        )
    )
