"""Load the DuckDB reference SQL that defines each query's expected result independently of Spark.

Each statement is stored in the ``sql`` folder next to its query. ``${name}`` includes another statement.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_LIBRARY = Path(__file__).parent
_WHITE_SPACE_SQL = (
    "concat("
    + ", ".join(f"chr({code})" for code in range(0x3001) if chr(code).isspace())
    + ")"
)


def sql_names(*extra_roots: Path) -> dict[str, Path]:
    """Map statement names to SQL files in the library and in the packages under ``extra_roots``."""
    return {
        file.stem: file
        for root in (_LIBRARY, *extra_roots)
        for file in root.glob("*/sql/*.sql")
    }


def read_sql(name: str, *extra_roots: Path) -> str:
    """Return the SQL statement ``name`` with its includes expanded recursively."""
    files = sql_names(*extra_roots)

    def expand_includes(statement_name: str) -> str:
        if statement_name == "white_space":
            return _WHITE_SPACE_SQL
        template = Template(files[statement_name].read_text(encoding="utf-8"))
        return template.substitute(
            {
                include: expand_includes(include)
                for include in template.get_identifiers()
            }
        )

    return expand_includes(name)
