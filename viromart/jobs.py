"""Job registry for the CLI and schedulers."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from viromart import plans, streaming

Job = Callable[..., DataFrame]


@cache
def all_jobs() -> dict[str, Job]:
    """Discover public functions in the job packages that take ``spark`` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and _is_job(name, function):
                    jobs[name] = function
    return jobs


def _is_job(name: str, function: Job) -> bool:
    signature = inspect.signature(function)
    takes_session = list(signature.parameters)[:1] == ["spark"]
    return (
        takes_session and signature.return_annotation == "DataFrame" and name[0] != "_"
    )
