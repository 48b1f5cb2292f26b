"""Catalog of the named queries and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from newslens.plans import (
    corpus,
    dashboard,
    embeddings,
    enrichment,
    entities,
    ingest,
    training,
)

MODULES = (ingest, enrichment, entities, dashboard, corpus, training, embeddings)


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load a self-contained DuckDB statement per query name. The statements read views named after the tables."""
    return {name: prepend_shared_ctes(sql) for name, sql in _read_sql("sql").items()}


def prepend_shared_ctes(sql: str) -> str:
    """Prepend the CTEs from ``sql/views`` that the statement references, directly or transitively."""
    views = _read_sql("sql/views")

    def resolve_ctes(statement: str) -> dict[str, str]:
        ctes = {}
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
            if name in views:
                ctes |= resolve_ctes(views[name]) | {
                    name: f"{name} AS (\n{views[name]})"
                }
        return ctes

    ctes = ",\n".join(resolve_ctes(sql).values())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


@cache
def _read_sql(folder: str) -> dict[str, str]:
    entries = sorted(
        (files(__package__) / folder).iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in entries
        if file.name.endswith(".sql")
    }
