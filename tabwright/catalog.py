"""Registry of the named jobs and reports that run on a directory of input tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabwright import plans, streaming

Report = Callable[[SparkSession, str], DataFrame]


def reports() -> dict[str, Report]:
    """Auto-discover the public ``(spark, sf_dir)`` functions in ``plans`` and ``streaming``, keyed by name."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(func).parameters
                )[:2] == ["spark", "sf_dir"]:
                    registry[name] = func
    return dict(sorted(registry.items()))


def get_docstring_summary(func: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(func).splitlines()[0]
