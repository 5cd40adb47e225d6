"""Deduplication by key and primary key validation."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct

from termlens.sources.scratch import stored


class KeyViolationError(ValueError):
    """Raised when a table has a duplicate key or a null in a key column."""


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, map(isnull, columns))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Null key values compare equal.

    Spark plans this as a window group limit on both sides of the shuffle, so a hot key shuffles one row per input
    partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def _find_invalid_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).count().filter((col("count") > 1) | any_null(keys))


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain nulls, with ``row_count``, distinct ``versions`` and ``null_key``.

    Invalid keys are first found from the key columns alone. If there are few, only their rows are shuffled in full.
    """
    key = struct(*keys).alias("_key")
    return (
        df.select("*", key)
        .join(stored(_find_invalid_keys(df, keys).select(key)), "_key", "left_semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("versions"))
        .withColumn("null_key", any_null(keys))
    )


def validate_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `KeyViolationError` unless ``keys`` are unique and non-null. Only the key columns are read."""
    violation = _find_invalid_keys(df, keys).orderBy(*keys).first()
    if violation:
        raise KeyViolationError(f"repeated or incomplete key: {violation.asDict()}")
