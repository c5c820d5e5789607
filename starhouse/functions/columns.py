"""Column expression helpers shared across jobs."""

import operator
import string
from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    date_format,
    lit,
    nullif,
    translate,
    trunc,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def is_filled(name: str) -> Column:
    """Return true if a string column is neither null nor empty. The result is never null."""
    return col(name).isNotNull() & (col(name) != "")


def empty_as_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is locale-independent and keeps the same length."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def any_field_differs(old_col: str, new_col: str, fields: Iterable[str]) -> Column:
    """Return true if two struct columns differ in any of the given fields, using null-safe comparison."""
    return any_of(~col(old_col)[name].eqNullSafe(col(new_col)[name]) for name in fields)


def names_where_true(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def date_literal(day: date | None) -> Column:
    """Build a date literal. Passing a date to ``lit`` would use Java's legacy calendar, which omits some early dates."""
    return lit(day and day.isoformat()).cast("date")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format a date's month for directory names, e.g. ``2026-09``, or ``undated`` for null."""
    return coalesce(date_format(day, "yyyy-MM"), lit("undated"))
