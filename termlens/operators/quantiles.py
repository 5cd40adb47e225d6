"""Exact quantiles from value counts, without holding a group in memory as ``percentile`` does."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, greatest, least, lit, when

from termlens.operators.ranking import with_running_totals

# 1-based position of quantile p among n sorted values: types 5 and 7 of Hyndman and Fan (1996).
_POSITION_FORMULAS = {
    "hazen": lambda n, p: n * p + 0.5,
    "inclusive": lambda n, p: (n - 1) * p + 1,
}


def exact_quantiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
    method: str = "hazen",
) -> DataFrame:
    """Return one row per group, with ``n`` and a column for each of the named ``quantiles``.

    ``counts`` holds each group's distinct ``value`` with its ``count``. Positions between two values are
    interpolated. The ``hazen`` method is the usual one for box plots; ``inclusive`` matches Spark's
    ``percentile``.
    """
    n = col("count_total")
    count_before = col("count_before")

    def value_at(rank: Column) -> Column:
        return F.max(
            when(
                (count_before < rank) & (rank <= count_before + col("count")),
                col("value"),
            )
        )

    def quantile(p: float) -> Column:
        position = least(greatest(_POSITION_FORMULAS[method](n, p), lit(1)), n)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + F.max(position - floor(position)) * (upper - lower)

    return (
        with_running_totals(counts, group_cols, ["value"], ["count"])
        .groupBy(*group_cols)
        .agg(
            F.max(n).alias("n"),
            *[quantile(p).alias(name) for name, p in quantiles.items()]
        )
    )
