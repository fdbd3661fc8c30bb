"""Every named analysis of the library, by name: ``name -> f(spark, data_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import analyses, modeling, reports, retention, selection, streams

# Tables that the analyses share rather than analyses of their own.
_SHARED = {"modelling_table"}


def _public_functions(module) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The module's public functions of (spark, data_dir); others are its helpers."""
    return {
        name: fn
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _SHARED
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def analyses_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (analyses, streams, reports, modeling, retention, selection):
        found.update(_public_functions(module))
    return found
