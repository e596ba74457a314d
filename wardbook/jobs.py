"""Job registry. Jobs are discovered by function signature, so the registry stays in sync with the code."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("loads", "plans", "refresh", "quality", "streaming", "models", "demo")


@cache
def all_jobs() -> dict[str, Job]:
    """Discover all public functions that take ``spark``, then ``source`` or ``target``, and return a DataFrame."""
    packages = (import_module(f"wardbook.{name}") for name in JOB_PACKAGES)
    modules = (
        import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def get_source_jobs() -> dict[str, Job]:
    """Return the jobs whose only required parameters are ``spark`` and ``source``."""
    return {
        name: job
        for name, job in all_jobs().items()
        if _get_required_parameters(job) == ["spark", "source"]
    }


def _get_required_parameters(job: Job) -> list[str]:
    parameters = inspect.signature(job).parameters
    return [
        name
        for name, parameter in parameters.items()
        if parameter.default is inspect.Parameter.empty
    ]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_parameters = list(signature.parameters)[:2] in (
        ["spark", "source"],
        ["spark", "target"],
    )
    return (
        has_job_parameters
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )
