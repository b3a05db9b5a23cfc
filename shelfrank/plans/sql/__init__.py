"""Reference SQL definitions of the deterministic queries, in DuckDB's dialect.

Tests compare the Spark plans against these definitions, which specify expected results and are not tuned for scale.
Each file references input tables by name and declares its dependencies on other definitions in a ``-- uses:`` line.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_definition(name: str) -> str:
    """Build a self-contained SQL statement for the named definition, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = _SQL_DIR.joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)", body, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, body)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
