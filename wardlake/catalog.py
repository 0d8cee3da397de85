"""Registry of queries that can be run by name: public functions taking ``(spark, path, ...)`` to a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from wardlake import models, plans, reports, streaming


def _discover_queries() -> Iterator[tuple[Callable[..., DataFrame], list[str]]]:
    for package in (reports, plans, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                parameters = list(signature.parameters)
                is_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if (
                    is_public
                    and parameters[:2] == ["spark", "path"]
                    and signature.return_annotation is DataFrame
                ):
                    yield function, parameters


REPORTS = {
    function.__name__: function
    for function, parameters in _discover_queries()
    if "output" not in parameters
}
STREAMS = {
    function.__name__: function
    for function, parameters in _discover_queries()
    if "pace" in parameters
}
JOBS = {
    function.__name__: function
    for function, _ in _discover_queries()
    if function.__name__ not in REPORTS | STREAMS
}
