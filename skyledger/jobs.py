"""Registry of the built-in jobs exposed by the CLI.

A job takes a SparkSession and a data directory and returns a DataFrame. Any other parameters have
defaults. Jobs that write output take ``output_dir``; rerunning with the same directory resumes the job.
"""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
_JobType = TypeVar("_JobType", bound=Job)

_PACKAGES = ("skyledger.plans", "skyledger.streaming")
_jobs: dict[str, Job] = {}


def job(function: _JobType) -> _JobType:
    """Register a function as a job under its own name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover and return all jobs, keyed and sorted by name."""
    for package in map(importlib.import_module, _PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))
