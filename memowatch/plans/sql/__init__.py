"""Reference implementations of the jobs in DuckDB SQL over the input tables, used to test job output.

A file whose first line is ``-- uses: a, b`` reads the results of ``a.sql`` and ``b.sql`` as tables.
"""

from importlib.resources import files

DEPENDENCY_PREFIX = "-- uses:"


def resolve_query_dependencies(*names: str) -> dict[str, str]:
    """Return the queries for ``names`` and their transitive dependencies, in topological order."""
    ordered_queries = {}
    for name in names:
        query = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
        first_line = query.partition("\n")[0]
        dependencies = (
            first_line.removeprefix(DEPENDENCY_PREFIX).replace(",", " ").split()
            if first_line.startswith(DEPENDENCY_PREFIX)
            else []
        )
        ordered_queries |= resolve_query_dependencies(*dependencies) | {name: query}
    return ordered_queries


def build_standalone_query(name: str) -> str:
    """Build a single statement that computes ``name`` from the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})"
        for cte_name, query in resolve_query_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
