"""Small helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, from_json, isnotnull, isnull, lit, when


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return col(f"`{name.replace('`', '``')}`")


def nested_literal(value: object, data_type: str) -> Column:
    """Build one literal from nested lists and dicts, constant-folded during query planning."""
    return from_json(lit(json.dumps(value)), data_type)


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs; null conditions don't match."""
    first_case, *other_cases = cases
    case_expr = reduce(
        lambda acc, case: acc.when(*case), other_cases, when(*first_case)
    )
    return case_expr.otherwise(otherwise)


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_in_null_safe(name: str, values: Collection[object]) -> Column:
    """Check whether a column's value is in `values`, where None matches null."""
    is_in_values = col(name).isin([value for value in values if value is not None])
    return is_in_values | isnull(name) if None in values else is_in_values


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(and_, map(isnotnull, columns))
