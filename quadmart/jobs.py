"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from quadmart import plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return discover_jobs(*modules)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Map names to public functions in ``modules`` that take ``spark`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def source_only_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs whose only required parameters are ``spark`` and ``source``."""

    def get_required_params(job: Callable) -> list[str]:
        parameters = inspect.signature(job).parameters.values()
        return [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]

    return {
        name: job
        for name, job in all_jobs().items()
        if get_required_params(job) == ["spark", "source"]
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:1] == ["spark"]
        and signature.return_annotation is DataFrame
    )
