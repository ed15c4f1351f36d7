"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scullery.jobs import (
    analyses,
    checks,
    cleaning,
    extraction,
    loading,
    modelling,
    predictions,
    profiles,
    reports,
    rule_previews,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    extraction,
    cleaning,
    rule_previews,
    modelling,
    checks,
    profiles,
    loading,
    reports,
    analyses,
    streams,
    predictions,
)

JOBS: dict[str, Job] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
