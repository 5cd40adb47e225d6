"""Partial aggregates that can be shared across queries.

A partial aggregate has one row per combination of its grouping keys, with the sum and count of each measure. A query
that uses `total` for sums and `mean` for means returns the same result on raw and pre-aggregated rows, as long as it
groups, filters and counts distinct values only by those keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide


def compute_partial_aggregates(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute each measure's sum and count by ``keys``, from raw rows or finer-grained partial aggregates."""
    sums = [total(df, measure).alias(f"_sum_{measure}") for measure in measures]
    counts = [_count(df, measure).alias(f"_count_{measure}") for measure in measures]
    return df.groupBy(*keys).agg(*sums, *counts)


def total(df: DataFrame, measure: str) -> Column:
    """Return an aggregate expression for the sum of ``measure`` in ``df``; null if there are no values."""
    return F.sum(f"_sum_{measure}" if _is_preaggregated(df, measure) else measure)


def mean(df: DataFrame, measure: str) -> Column:
    """Return an aggregate expression for the mean of ``measure`` in ``df``; null if there are no values."""
    return try_divide(total(df, measure), _count(df, measure))


def _count(df: DataFrame, measure: str) -> Column:
    return (
        F.sum(f"_count_{measure}") if _is_preaggregated(df, measure) else count(measure)
    )


def _is_preaggregated(df: DataFrame, measure: str) -> bool:
    return f"_count_{measure}" in df.columns
