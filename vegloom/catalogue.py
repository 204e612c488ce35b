"""Discovery of built-in jobs: ``queries`` functions that take a session and a table directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "operators",
    "quality",
    "changes",
    "taxonomy",
    "ecology",
    "spatial",
    "similarity",
    "models",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. Jobs that write data also take an output ``folder``."""
    modules = (import_module(f"vegloom.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
