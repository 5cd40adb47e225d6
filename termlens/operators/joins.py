"""Join a DataFrame with skewed keys to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, allowing skew join optimization when ``lookup`` is too large to broadcast.

    Spark splits a skewed partition only if both sides come directly from a shuffle. A lookup aggregated by the
    join keys is already partitioned by them and would skip the shuffle, sending all rows of a hot key to one task.
    Wrapping its keys in an identity expression hides that partitioning, and costs nothing in a broadcast join.
    """
    return rows.join(
        lookup.withColumns({key: greatest(key, key) for key in keys}), list(keys), how
    )
