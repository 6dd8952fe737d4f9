"""Job discovery.

A job is a function named ``<name>_job`` that takes a SparkSession and directory paths and returns
a DataFrame. Jobs are discovered automatically and exposed as CLI subcommands.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

JOB_PACKAGES = ("sources", "plans", "analytics", "audits", "models", "streaming")
JOB_SUFFIX = "_job"


def find_jobs(
    packages: Sequence[str] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in package and module order."""
    jobs = {}
    for package_name in packages:
        package = importlib.import_module(f"chartlab.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.endswith(JOB_SUFFIX) and function.__module__ == module.__name__:
                    jobs[name.removesuffix(JOB_SUFFIX)] = function
    return jobs
