"""Reference SQL implementations of the queries, for validating results on another engine.

Each package has a ``sql`` directory with one DuckDB statement per result. These express the query
semantics as directly as possible and are not tuned for scale. A statement references input tables by
name, and may reference another statement's result by its file name.
"""

import re
from pathlib import Path

# Macros for parsing dates and numbers from strings; @ is a placeholder for the trimmed argument.
_MACROS = {
    "READ_DATE": (
        "CASE WHEN contains(@, '0000') THEN NULL"
        " WHEN regexp_full_match(@, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(@, '%Y-%m-%d')::DATE"
        " WHEN regexp_full_match(@, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(@, '%d-%m-%Y')::DATE END"
    ),
    "READ_QUANTITY": "CASE WHEN regexp_full_match(@, '[+-]?[0-9]{1,9}') THEN try_cast(@ AS BIGINT) END",
    "READ_SERIAL": "CASE WHEN regexp_full_match(@, '[+-]?[0-9]{1,18}') THEN try_cast(@ AS BIGINT) END",
    "READ_PRICE": (
        "CASE WHEN regexp_full_match(@, '[+-]?[0-9]{1,9}([.][0-9]{1,6})?') THEN try_cast(@ AS DOUBLE) END"
    ),
}


def load_sql(name: str, *extra_roots: Path) -> str:
    """Load ``NAME.sql`` as a standalone query using :func:`inline_dependencies`."""
    return inline_dependencies(f"SELECT * FROM {name}", *extra_roots)


def inline_dependencies(query: str, *extra_roots: Path) -> str:
    """Prepend a SELECT's dependencies as CTEs and expand macros, so that it needs only the input tables.

    ``extra_roots`` are directories of additional packages whose statements depend on the library's.
    """
    roots = (Path(__file__).parent, *extra_roots)
    sql_files = {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
            if name in sql_files and name not in dependencies:
                sql = sql_files[name].read_text(encoding="utf-8")
                collect_dependencies(sql)
                dependencies[name] = sql

    collect_dependencies(query)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return re.sub(
        rf"({'|'.join(_MACROS)})\(([^()]+)\)",
        lambda match: _MACROS[match[1]].replace("@", f"trim({match[2]}, ' ')"),
        f"WITH {ctes}\n{query}" if ctes else query,
    )
