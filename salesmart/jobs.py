"""Job registry: public functions that take ``(spark, source, ...)`` and return a DataFrame.

New jobs in the packages below are discovered automatically and exposed by name in the CLI.
"""

import inspect
from collections.abc import Callable, Iterator
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame

from salesmart import analytics, audits, marts, models, plans, streaming

Job = Callable[..., DataFrame]


def _discover_jobs(package: ModuleType) -> Iterator[Job]:
    for module in iter_modules(package.__path__, f"{package.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            if (
                function.__module__ == module.name
                and name[0] != "_"
                and _is_job(function)
            ):
                yield function


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "source"]
    return has_job_params and signature.return_annotation is DataFrame


JOBS = {
    job.__name__: job
    for package in (plans, marts, audits, analytics, models, streaming)
    for job in _discover_jobs(package)
}
