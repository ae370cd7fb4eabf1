"""Catalog of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidegate.models import queries as models
from tidegate.operators import queries as operators
from tidegate.plans import queries as plans
from tidegate.plans import steps
from tidegate.reports import queries as reports
from tidegate.sources import queries as sources

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that accept ``tables_dir``, keyed by name."""
    return {
        name: function
        for module in (plans, sources, operators, steps, reports, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "tables_dir" in inspect.signature(function).parameters
    }
