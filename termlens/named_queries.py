"""Discover named queries: public functions in ``queries`` modules that require only ``spark`` and ``data_dir``."""

import inspect
from collections.abc import Callable, Mapping
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingest",
    "explore",
    "reports",
    "charts",
    "plans",
    "mart",
    "feed",
    "quality",
    "analysis",
    "estimates",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = [import_module(f"termlens.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_query(function)
    }


def parse_options(query: Query, raw_options: Mapping[str, str]) -> dict:
    """Parse string values for a query's optional parameters, converting each to the type of its default."""
    parameters = inspect.signature(query).parameters.values()
    types = {
        option.name: type(option.default)
        for option in parameters
        if option.default is not option.empty
    }
    if unknown := raw_options.keys() - types.keys():
        raise ValueError(
            f"{query.__name__} has no option {min(unknown)}; it has {', '.join(types) or 'none'}"
        )
    parsers = {
        name: datetime.fromisoformat if type_ is datetime else type_
        for name, type_ in types.items()
    }
    return {name: parsers[name](value) for name, value in raw_options.items()}


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
