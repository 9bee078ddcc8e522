"""Discover jobs by name and load their reference SQL queries."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from stationlake.plans import (
    charts,
    climate,
    models,
    quality,
    raw_files,
    reports,
    spatial,
    store,
    streams,
)

_SQL_DIR = resources.files("stationlake.plans") / "sql"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in (
            raw_files,
            store,
            quality,
            reports,
            charts,
            climate,
            spatial,
            models,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def has_sql(job_name: str) -> bool:
    """Return whether the job has a reference query. Models, sketches and images have no SQL equivalent."""
    return (_SQL_DIR / f"{job_name}.sql").is_file()


def _find_referenced_ctes(query: str) -> dict[str, str]:
    ctes = {}
    for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", query):
        path = _SQL_DIR / "terms" / f"{name}.sql"
        if path.is_file():
            definition = path.read_text()
            ctes |= _find_referenced_ctes(definition) | {name: definition}
    return ctes


def prepend_ctes(query: str) -> str:
    """Prepend the definitions of the shared CTEs that a query references, such as ``readings``."""
    ctes = ",\n".join(
        f"{name} AS (\n{definition})"
        for name, definition in _find_referenced_ctes(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def get_job_sql(job_name: str) -> str:
    """Return the job's reference SQL as a single DuckDB query over the input tables.

    The queries favour readability over performance. Shared CTEs are defined once, in
    ``sql/terms``.
    """
    return prepend_ctes((_SQL_DIR / f"{job_name}.sql").read_text())
