"""Job discovery for :mod:`stockcast.plans`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from stockcast import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public plan functions that take ``(spark, data_dir)`` and return a DataFrame, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(
        plans.__path__, prefix=f"{plans.__name__}."
    ):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and _is_job(member)
            ):
                jobs[name] = member
    return jobs


def _is_job(func: Job) -> bool:
    signature = inspect.signature(func)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation == "DataFrame"
        and not func.__name__.startswith("_")
    )
