"""Reference implementations of the jobs in plain DuckDB SQL. Tests compare job output against them.

Each statement lives in ``sql/<name>.sql`` next to the jobs and reads the raw tables as views. A
``-- Uses: a, b`` comment declares its dependencies on other statements. Nothing here runs in production.
"""

import re
from functools import cache
from importlib import resources

_PACKAGES = ("barograph.plans", "barograph.streaming")


@cache
def _load_statements() -> dict[str, str]:
    files = (
        file
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def _resolve_dependencies(name: str) -> list[str]:
    declared_deps = " ".join(
        re.findall(r"^-- Uses: (.*)", _load_statements()[name], re.MULTILINE)
    )
    all_deps = (
        dep
        for direct_dep in re.findall(r"\w+", declared_deps)
        for dep in _resolve_dependencies(direct_dep)
    )
    return list(dict.fromkeys([*all_deps, name]))


def has_plain_sql(name: str) -> bool:
    return name in _load_statements()


def plain_sql(name: str, **overrides: str) -> str:
    """Build a self-contained query with its dependencies as CTEs. ``overrides`` replaces statements by name."""
    statements = _load_statements() | overrides
    ctes = (
        f"{cte_name} AS (\n{statements[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
