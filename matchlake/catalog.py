"""Catalog of built-in queries by name. Each takes a session and a data folder and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "plans",
    "sinks",
    "quality",
    "reports",
    "privacy",
    "analytics",
    "learning",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module whose first parameters are (spark, data_dir)."""
    return {
        name: function
        for package in PACKAGES
        for name, function in inspect.getmembers(
            import_module(f"matchlake.{package}.queries"), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
