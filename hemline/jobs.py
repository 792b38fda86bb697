"""Job discovery. A job is a public function that needs only a SparkSession and the input tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from hemline import analytics, models, plans, quality, streaming

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the public functions that require only ``spark`` and ``inputs``, keyed by name."""
    jobs = {}
    for package in (plans, quality, analytics, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs[name] = function
    return jobs


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "inputs"] and not function.__name__.startswith("_")
