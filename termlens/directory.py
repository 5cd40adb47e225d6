"""Lookup views of the department directory, with ``depart`` as the join key to the log.

The directory has no unique key: an id can repeat with the same or a different name, and two ids can share a name.
Names are compared exactly. Joins to these views have no broadcast hint. Spark broadcasts them when the
directory's measured size allows it, and uses a shuffle join otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnotnull, sort_array


def _entries(departments: DataFrame) -> DataFrame:
    return departments.filter(isnotnull("id")).select(col("id").alias("depart"), "name")


def get_all_names(departments: DataFrame) -> DataFrame:
    """Return distinct code and ``name`` pairs, including null names; a code with two names joins to both."""
    return _entries(departments).distinct()


def get_min_names(departments: DataFrame) -> DataFrame:
    """Return the minimum ``name`` per department code, or null if all its names are null."""
    return _entries(departments).groupBy("depart").agg(F.min("name").alias("name"))


def collect_names(departments: DataFrame) -> DataFrame:
    """Collect a sorted array of distinct non-null ``names`` per department code."""
    return (
        _entries(departments)
        .groupBy("depart")
        .agg(sort_array(collect_set("name")).alias("names"))
    )


def count_rows_per_code(departments: DataFrame) -> DataFrame:
    """Count the rows per department code as ``directory_rows``."""
    return (
        _entries(departments).groupBy("depart").agg(count("*").alias("directory_rows"))
    )
