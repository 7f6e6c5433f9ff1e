"""Registry of named queries: functions that take a Spark session and a data directory and return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "extract",
    "ingest",
    "warehouse",
    "scoring",
    "plans",
    "quality",
    "reports",
    "network",
    "streaming",
    "estimates",
    "learning",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"forgelake.{package}.queries") for package in PACKAGES)
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
