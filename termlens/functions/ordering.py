"""Sort keys that can be used inside ``min`` and ``max``."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, struct


def nulls_last_sort_key(*column_names: str) -> Column:
    """Build a struct that sorts by the given columns in order, with nulls last.

    Spark sorts nulls first inside structs, so each column is preceded by an is-null flag. The columns keep
    their names and can be read from the struct returned by ``min`` or ``max``.
    """
    fields = []
    for name in column_names:
        fields += [isnull(name).alias(f"{name}_is_null"), col(name)]
    return struct(*fields)
