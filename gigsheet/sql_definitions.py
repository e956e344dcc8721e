"""Reference query definitions in DuckDB SQL, which tests compare the Spark jobs against.

Each definition is a ``<name>.sql`` file next to the query's code. It references input tables by
name and declares dependencies on other definitions in a ``-- uses:`` line, where ``a AS b``
substitutes definition ``a`` for table ``b``.

SQL cannot parse HTML, so page query definitions read two additional tables,
``extracted_cards`` and ``extracted_prices``, which the caller must provide.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_bodies() -> dict[str, str]:
    sql_files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_files}


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement for a definition, with its dependencies as CTEs."""
    ctes = {}

    def add_cte(reference: str) -> None:
        source, _, alias = reference.partition(" AS ")
        for line in _USES_PATTERN.findall(_load_sql_bodies()[source]):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(alias or source, _load_sql_bodies()[source])

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def list_definition_names(from_extracted: bool = False) -> list[str]:
    """List definitions that need only input tables, or extracted pages if ``from_extracted``."""
    return [
        name
        for name in _load_sql_bodies()
        if ("FROM extracted_" in build_definition_sql(name)) == from_extracted
    ]
