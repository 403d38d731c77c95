"""Reference implementations of each job in plain DuckDB SQL over the input tables.

Tests compare each job's output with its reference query. The SQL favors obvious correctness over
scalability. A file can query other files' results as tables by listing them in a ``-- uses:`` line.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_query(name: str) -> str:
    """Load ``<name>.sql`` with its dependencies inlined."""
    return inline_dependencies(source(name))


def source(name: str) -> str:
    """Return the raw contents of ``<name>.sql``."""
    return (files(__package__) / f"{name}.sql").read_text()


def inline_dependencies(query: str) -> str:
    """Make a query self-contained by prepending its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{source(name)})" for name in resolve_dependencies(query)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def resolve_dependencies(query: str) -> list[str]:
    """Return a query's transitive dependencies in topological order."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*resolve_dependencies(source(name)), name)
        )
    )
