"""Helpers for sharing expressions between grouped and window aggregations."""

from pyspark.sql import Column, WindowSpec


def over(aggregate: Column, window: WindowSpec | None) -> Column:
    """Apply ``aggregate`` over ``window``, or leave it as a group aggregate if ``window`` is None."""
    return aggregate if window is None else aggregate.over(window)
