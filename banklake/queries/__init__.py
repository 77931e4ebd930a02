"""Queries and jobs exposed as ``(spark, data_dir)`` functions over a directory of raw Parquet files.

They do not require materialised layers. Except for jobs and streams, ``data_dir`` may also be a
lakehouse root, which avoids cleaning the raw data again.

Most return a lazy DataFrame; those that write or export data use a new subdirectory of the
cluster's shared directory. The accompanying ``.sql`` files are independent implementations of the
same queries, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all ``(spark, data_dir)`` functions in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
