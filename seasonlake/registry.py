"""Query discovery for the CLI and other tools."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from seasonlake import plans, streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``plans`` and ``streaming`` functions that take ``(spark, root)`` first, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "root"]:
                    queries[name] = function
    return queries
