"""All named queries, for listing them and running one by name.

A query is a public function of a package's `queries` module that returns a DataFrame. It takes a
session and the folder of the source tables, and perhaps further parameters with defaults.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Collection, Mapping
from datetime import date
from importlib import import_module
from typing import Any, get_type_hints

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "ingest",
    "warehouse",
    "plans",
    "reports",
    "customers",
    "geography",
    "quality",
    "changes",
    "ml",
    "streaming",
)

# How to read a parameter of each type from text.
PARAMETER_PARSERS: dict[Any, Callable[[str], Any]] = {
    int: int,
    float: float,
    float | None: float,
    str | None: str,
    date: date.fromisoformat,
    Collection[str]: lambda text: text.split(","),
    Collection[date]: lambda text: [date.fromisoformat(day) for day in text.split(",")],
}


def discover_queries() -> dict[str, Query]:
    """Every query by its name, package by package."""
    modules = [import_module(f"parcelstar.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_query(member) and member.__module__ == module.__name__
    }


def parameters(query: Query) -> dict[str, Any]:
    """The types of a query's optional parameters, by name."""
    types = get_type_hints(query)
    return {name: types[name] for name in list(inspect.signature(query).parameters)[2:]}


def parse_query_arguments(query: Query, texts: Mapping[str, str]) -> dict[str, Any]:
    """Turn text from a command line into keyword arguments for a query."""
    types = parameters(query)
    if unknown := sorted(set(texts) - set(types)):
        offered = ", ".join(types) or "none"
        raise ValueError(
            f"{query.__name__} has no parameter {unknown[0]}; it has {offered}"
        )
    return {name: PARAMETER_PARSERS[types[name]](text) for name, text in texts.items()}


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and member.__annotations__.get("return") == "DataFrame"
    )
