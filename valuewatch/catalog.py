"""Discover jobs and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from valuewatch import plans, streaming

Job = Callable[..., DataFrame]


def iter_job_modules() -> Iterator[ModuleType]:
    """Import and yield every module in the job packages."""
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member, eval_str=False)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public `(spark, data_dir, ...) -> DataFrame` functions defined in `module`, keyed by name."""
    return {
        name: job
        for name, job in inspect.getmembers(module, _is_job)
        if job.__module__ == module.__name__
    }


def jobs() -> dict[str, Job]:
    """Return all jobs in `plans` and `streaming`, keyed by name."""
    return {
        name: job
        for module in iter_job_modules()
        for name, job in get_module_jobs(module).items()
    }
