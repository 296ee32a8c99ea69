"""Job registry and lookup of each job's reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "barriolens.plans.ingestion.jobs",
    "barriolens.plans.loading.jobs",
    "barriolens.plans.upkeep.jobs",
    "barriolens.plans.market.jobs",
    "barriolens.plans.operations.jobs",
    "barriolens.plans.community.jobs",
    "barriolens.plans.exports.jobs",
    "barriolens.plans.history.jobs",
    "barriolens.plans.territory.jobs",
    "barriolens.plans.alerts.jobs",
    "barriolens.plans.discovery.jobs",
    "barriolens.streaming.ingest",
    "barriolens.streaming.alerts",
    "barriolens.streaming.metrics",
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs by name: the public functions in ``JOB_MODULES`` that take ``spark`` and ``data_dir`` first."""
    return {
        name: member
        for module in map(import_module, JOB_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of the job with its default arguments, or None if there is none.

    The SQL file is stored next to the job's module. It is a test reference, written for clarity on small tables.
    """
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
