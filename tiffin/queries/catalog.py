"""Discovery of query functions by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiffin import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Find every public function in this package that takes a session and a folder and returns a DataFrame."""
    queries_by_name = {}
    for module in pkgutil.walk_packages(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if (
                function.__module__ == module.name
                and not name.startswith("_")
                and _is_query(function)
            ):
                queries_by_name[name] = function
    return dict(sorted(queries_by_name.items()))


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "folder"]
        and signature.return_annotation is DataFrame
    )
