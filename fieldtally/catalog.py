"""Discovery and argument parsing for the library's built-in queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fieldtally import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_PARSERS = {
    int: int,
    str: str,
    str | None: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_queries() -> dict[str, Query]:
    """Find the public functions that take ``spark`` and ``data_dir`` and return a DataFrame, keyed by name."""
    queries = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and list(signature.parameters)[:2] == ["spark", "data_dir"]
                    and signature.return_annotation is DataFrame
                ):
                    queries[name] = function
    return queries


def parse_arguments(query: Query, raw_args: Mapping[str, str]) -> dict[str, object]:
    """Parse strings into typed values for a query's optional parameters, such as a seed or a closing date."""
    optional_params = list(inspect.signature(query).parameters.values())[2:]
    parsers = {
        param.name: _PARSERS[param.annotation]
        for param in optional_params
        if param.annotation in _PARSERS
    }
    if unknown := sorted(raw_args.keys() - parsers.keys()):
        raise ValueError(
            f"{query.__name__} takes {', '.join(parsers) or 'no parameters'}, not {', '.join(unknown)}"
        )
    return {name: parsers[name](raw_value) for name, raw_value in raw_args.items()}
