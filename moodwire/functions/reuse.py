"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, spark_partition_id, transform, when


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator. Use only as a top-level column expression.

    The optimizer inlines a regular column's expression into every downstream filter on that
    column, but it cannot inline through a generator.
    """
    return explode(array(value))


def evaluate_once_if_used(value: Column) -> Column:
    """Like ``evaluate_once``, but allow the column to be pruned if it is never read.

    The condition is always true but nondeterministic, which blocks predicate pushdown past the
    column. Apply any filters that should be pushed down to the scan first.
    """
    return when(spark_partition_id() >= 0, value)
