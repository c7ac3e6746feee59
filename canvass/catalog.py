"""Discovery of the built-in jobs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from canvass import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir, ...)`` functions in ``canvass.plans`` by name, excluding ``inputs``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_in_module = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            parameters = list(inspect.signature(function).parameters)
            if (
                is_public_in_module
                and module_info.name != "inputs"
                and parameters[:2] == ["spark", "data_dir"]
            ):
                jobs[name] = function
    return jobs
