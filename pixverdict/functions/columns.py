"""Shared helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination in array functions."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def first_matching_case(**cases: Column) -> Column:
    """Return the name of the first true condition. Defaults to null unless ``.otherwise`` is chained."""
    (name, condition), *rest = cases.items()
    return reduce(
        lambda acc, case: acc.when(case[1], case[0]), rest, F.when(condition, name)
    )


def any_null(*values: ColumnOrName) -> Column:
    return reduce(operator.or_, (col(value).isNull() for value in values))


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite. Returns false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def all_finite(values: ColumnOrName) -> Column:
    """Check whether an array is non-null and contains only finite numbers."""
    return F.coalesce(F.forall(values, is_finite), F.lit(False))


def null_unless(condition: Column, *names: str) -> list[Column]:
    """Return the named columns, set to null in rows where ``condition`` is not true."""
    return [F.when(condition, F.col(name)).alias(name) for name in names]
