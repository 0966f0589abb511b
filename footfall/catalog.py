"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from footfall import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of every ``jobs`` module, keyed by name and ordered by package."""
    packages = [
        f"plans.{package.name}"
        for package in pkgutil.iter_modules(plans.__path__)
        if package.ispkg
    ]
    modules = [
        importlib.import_module(f"footfall.{package}.jobs")
        for package in (*packages, "streaming")
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
