"""Dry runs of type repairs, which compute the result without modifying the source table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, isnotnull
from pyspark.sql.types import StructType

from termlens import schemas
from termlens.functions.conversion import parse_decimal_comma, parse_number
from termlens.functions.numeric import finite_or_null
from termlens.operators.reshape import explode_records
from termlens.operators.retyping import retype, with_parsed_values


class TypeRepair:
    """A dry run of converting a loosely typed table to ``schema``."""

    def __init__(self, df: DataFrame, schema: StructType = schemas.LOGS):
        self._loose = df
        self._schema = schema

    def column_types(self) -> list[tuple[str, str, str]]:
        """Return each column's name, source type and target type, in table order."""
        return [
            (name, dtype, self._schema[name].dataType.simpleString())
            for name, dtype in self._loose.dtypes
        ]

    def rows(self) -> DataFrame:
        """Return the repaired rows, with invalid values set to null and their columns listed in ``bad_columns``."""
        return retype(self._loose, self._schema)

    def would_fail(self) -> bool:
        """Return whether a strict repair would fail on an invalid value. The scan stops at the first one."""
        return not self.rows().filter(isnotnull("bad_columns")).isEmpty()

    def report(self) -> DataFrame:
        """Return one row per column with its source and target types and ``non_null`` and ``bad_values`` counts."""
        parsed_df, parsed_columns = with_parsed_values(self._loose, self._schema)
        return parsed_df.select(
            explode_records(
                {
                    "ordinal": ordinal,
                    "column_name": name,
                    "type_before": source_type,
                    "type_after": target_type,
                    "non_null": count(name),
                    "bad_values": count(name) - count(parsed_columns.get(name, name)),
                }
                for ordinal, (name, source_type, target_type) in enumerate(
                    self.column_types(), start=1
                )
            )
        )


def compute_repaired_mean(df: DataFrame, column: str = "s_all_avg") -> DataFrame:
    """The mean of a text column with decimal commas, and how many texts did and did not give a finite number."""
    parsed_df = df.select(column, parse_decimal_comma(col(column)).alias("number"))
    number = finite_or_null(col("number"))
    return parsed_df.agg(
        avg(number).alias("avg_activity"),
        count(number).alias("values_used"),
        (count(column) - count(number)).alias("bad_values"),
    )


def coerce_activity(staging_df: DataFrame) -> DataFrame:
    """Convert the ten activity columns to numbers. Unparseable values, including decimal commas, become null."""
    activity_columns = [
        name
        for name in schemas.LOGS.names
        if name in schemas.COUNTERS + schemas.AVERAGES
    ]
    parsed_columns = [parse_number(col(name)).alias(name) for name in activity_columns]
    return staging_df.select("courseid", "userid", "num_week", *parsed_columns)
