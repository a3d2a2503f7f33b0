"""Job discovery and lookup of each job's equivalent SQL."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    "tourmart.plans.ingest.jobs",
    "tourmart.plans.steps.jobs",
    "tourmart.plans.reports.jobs",
    "tourmart.plans.changes.jobs",
    "tourmart.plans.quality.jobs",
    "tourmart.plans.insights.jobs",
    "tourmart.plans.models.jobs",
    "tourmart.streaming.jobs",
)


def all_jobs(modules: Sequence[str] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` that take ``spark``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
        and "spark" in inspect.signature(member).parameters
    }


def equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB SQL, if any. It expects views named after the tables."""
    package = job.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{job.__name__}.sql" if package else None
    return (
        sql_file.read_text(encoding="utf-8")
        if sql_file and sql_file.is_file()
        else None
    )
