"""Parsing of CSV lines into string records and then typed records, shared by batch and streaming loads."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from termlens.functions.csv_fields import get_line_error, split_fields
from termlens.operators.key_filter import bloom_anti_join
from termlens.operators.retyping import retype
from termlens.schemas import BAD_LINES, MAX_TEXT_LENGTH
from termlens.sources.csv_files import (
    build_block_index,
    with_line_numbers,
    with_position,
)
from termlens.sources.scratch import staged, stored


class FileRecords(NamedTuple):
    """Valid records (``good``) and invalid lines (``bad``, in the `BAD_LINES` schema), each with an ``export`` column."""

    good: DataFrame
    bad: DataFrame


def find_archive_headers(archive: DataFrame) -> DataFrame:
    """Return the ``file_id`` and ``line_no`` of the first line of each archived file."""
    return stored(archive.groupBy("file_id").agg(F.min("line_no").alias("line_no")))


def drop_headers(archive: DataFrame, headers: DataFrame) -> DataFrame:
    """Remove the header lines returned by `find_archive_headers` from the archive."""
    return bloom_anti_join(archive, headers, ["file_id", "line_no"])


def parse_text_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text`` into string columns named after ``schema``, recording any parse error in ``problem``."""
    validated_df = lines.withColumn(
        "problem", get_line_error(col("line_text"), len(schema))
    )
    fields = split_fields(when(isnull("problem"), col("line_text")), schema)
    return validated_df.withColumn("_fields", fields).select(
        *validated_df.columns, "_fields.*"
    )


def parse_typed_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Run `parse_text_records` and cast to ``schema``. ``line_text`` is kept only for rows with a ``problem``."""
    return (
        retype(parse_text_records(lines, schema), schema, MAX_TEXT_LENGTH)
        .withColumn(
            "problem",
            coalesce("problem", concat(lit("invalid value in "), "bad_columns")),
        )
        .withColumn("line_text", when(isnotnull("problem"), col("line_text")))
        .drop("bad_columns")
    )


@contextmanager
def file_records(
    lines: DataFrame, schema: StructType, export: Column
) -> Iterator[FileRecords]:
    """Parse whole files with `parse_typed_records` and yield valid records and invalid lines, excluding headers.

    The files are parsed once and staged in shared scratch space that is freed after the ``with`` block. Only invalid
    lines are numbered, so valid records can be written without a shuffle.
    """
    parsed_df = parse_typed_records(with_position(lines), schema).withColumn(
        "is_good", isnull("problem")
    )
    with staged(parsed_df) as records:
        records, blocks = records.withColumn("export", export), build_block_index(
            records, "is_good"
        )
        headers = blocks.filter(col("lines_before") == 0)
        invalid_df = records.filter(~col("is_good")).join(
            headers, "position", "left_anti"
        )
        yield FileRecords(
            bloom_anti_join(
                records.filter("is_good"), headers.filter("is_good"), ["position"]
            ),
            with_line_numbers(invalid_df, blocks).select("export", *BAD_LINES.names),
        )
