"""Finding a ready-made query, or the SQL that states its result, by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "ingestion",
    "metrics",
    "detection",
    "alerting",
    "audits",
    "behaviour",
    "diagnosis",
    "models",
)


def discover_queries(area: str) -> dict[str, Query]:
    module = import_module(f"watchtide.plans.{area}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for area in QUERY_PACKAGES
        for name, query in discover_queries(area).items()
    }


def load_query_sql(query: Query) -> str | None:
    """The DuckDB SQL beside ``query``, if any. A ``{{name}}`` in it includes ``shared/name.sql``."""
    package = query.__module__.rpartition(".")[0]
    if (
        not package
        or not (file := resources.files(package) / f"{query.__name__}.sql").is_file()
    ):
        return None
    shared = resources.files(__package__) / "shared"

    def expanded(text: str) -> str:
        return re.sub(r"\{\{(\w+)\}\}", lambda use: included(use[1]), text)

    def included(name: str) -> str:
        return expanded((shared / f"{name}.sql").read_text(encoding="utf-8").strip())

    return expanded(file.read_text(encoding="utf-8"))
