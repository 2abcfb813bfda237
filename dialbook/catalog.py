"""Job registry and lookup of each job's reference SQL."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from dialbook import streaming
from dialbook.plans import (
    estimates,
    incremental,
    ingest,
    insights,
    matching,
    models,
    quality,
    reports,
)

Job = Callable[..., DataFrame]

PACKAGES = (
    reports,
    ingest,
    quality,
    insights,
    incremental,
    streaming,
    matching,
    estimates,
    models,
)


def list_jobs() -> dict[str, Job]:
    """Return all exported jobs by name. Each takes a SparkSession and the input table directory."""
    return {
        name: getattr(package, name) for package in PACKAGES for name in package.__all__
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query that reproduces the job's result from the input tables, if any."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
