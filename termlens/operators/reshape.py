"""Wide-to-long reshaping with multiple value columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, struct


def explode_records(records: Iterable[Mapping[str, Column | str | int]]) -> Column:
    """Build a generator column that emits one row per record, using the record's keys as column names.

    The values may be aggregate expressions. In a global aggregation, all records are computed in a single scan and
    are returned even if the table is empty.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))
