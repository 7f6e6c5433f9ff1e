"""Helpers that avoid re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, transform


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so it is evaluated once. Use in ``select`` or ``withColumn``.

    The optimizer inlines a regular column's expression into every filter that references it, so a
    document can end up being parsed many times. Generator output is never inlined.
    """
    return explode_outer(array(value))


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` as a single expression, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
