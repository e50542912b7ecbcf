"""Helpers for combining conditions and building row-level checks from the declared rules."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, coalesce, expr, lit, when

from quadmart.model.rules import Field, role_flag


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(labeled_conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return coalesce(
        *[when(condition, label) for label, condition in labeled_conditions]
    )


def all_matching_labels(labeled_conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return the labels of all true conditions as an array."""
    labels = [
        when(condition, label).otherwise("") for label, condition in labeled_conditions
    ]
    return array_remove(array(*labels), "")


def is_missing_required_value(*fields: Field) -> Column:
    """Check for nulls in required columns. Role-specific columns apply only to that role's rows."""
    return _any_true(
        f"{field.name} IS NULL AND {role_flag(field.role) if field.role else 'true'}"
        for field in fields
        if field.required
    )


def is_too_long(*fields: Field) -> Column:
    """Check whether any string exceeds its column's maximum length in characters."""
    return _any_true(
        f"length({field.name}) > {field.length}" for field in fields if field.length
    )


def fails_check(*fields: Field) -> Column:
    """Return whether any check constraint is violated. Checks that evaluate to null pass."""
    return _any_true(f"NOT ({field.check})" for field in fields if field.check)


def row_level_checks(*fields: Field) -> list[tuple[str, Column]]:
    """Return the labeled failure conditions that depend on a single row, most basic first."""
    return [
        ("missing_value", is_missing_required_value(*fields)),
        ("too_long", is_too_long(*fields)),
        ("failed_check", fails_check(*fields)),
    ]


def _any_true(conditions: Iterable[str]) -> Column:
    return expr(f"({' OR '.join(conditions) or 'false'}) IS TRUE")
