"""Registry of built-in jobs, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import checks, marts, reports, reshaping, runs, staging

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (runs, staging, marts, reports, checks, reshaping)
    for name, job in vars(module).items()
    if isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return JOBS[name].__doc__.splitlines()[0]
