"""Arithmetic helpers that return null where plain operators would fail or propagate NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)
from pyspark.sql.types import DataType


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    return when(F.abs(value) < float("inf"), value)


def decimal_ratio(
    numerator: Column, denominator: Column, result_type: DataType
) -> Column:
    """Divide two integers exactly and round half away from zero to ``result_type``.

    Doubles would round 201/200 down to 1.00. Returns null if the denominator is zero or the quotient
    overflows ``result_type``.
    """
    quotient = try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(10,0)")
    )
    return quotient.try_cast(result_type)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values in a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def clamp_non_negative(value: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return greatest(value, lit(0))


def single_bit(position: Column) -> Column:
    """Return a bigint with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def log1p_count(count: Column | str) -> Column:
    """Return ln(1 + count) to compress long-tailed event counts, treating null and negative counts as 0."""
    return log1p(clamp_non_negative(count))
