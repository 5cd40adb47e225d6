"""Line-based reading and writing of CSV export files.

Spark's text source splits a large file into blocks that are read in parallel, so no single task has to read
a whole file. Line numbers are derived afterwards, only where needed, from each block's line count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    isnotnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    when,
)

from termlens.session import shuffle_partitions
from termlens.sources.filesystem import qualify_path
from termlens.sources.scratch import stored

_MIN_PART_LINES = 10_000
_MAX_PART_LINES = 1_000_000

_EXPORT_PART_PATTERN = r"/line_shift=([0-9]+)/[^/]+\z"
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines under ``folder``, including blank ones, as ``file``, ``block`` (byte offset) and ``line_text``."""
    return _with_file_metadata(spark.read.options(**_TEXT_OPTIONS).text(folder))


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream lines from the files that land in ``folder``, with the same columns as `read_lines`."""
    return _with_file_metadata(
        spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, **_TEXT_OPTIONS
        ).text(folder)
    )


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    line = col("value")
    return raw_lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def top_level_path(spark: SparkSession, folder: str) -> Column:
    """Return a column that truncates the ``file`` path to the file or subfolder directly under ``folder``."""
    depth = len(
        [segment for segment in qualify_path(spark, folder).split("/") if segment]
    )
    return regexp_extract("file", f"^(?:[^/]++/++){{{depth}}}[^/]++", 0)


def with_position(lines: DataFrame) -> DataFrame:
    """Add a ``position`` column that is consecutive within each block. Call this before any shuffle or filter."""
    return lines.withColumn("position", monotonically_increasing_id())


def build_block_index(lines: DataFrame, *first_line_cols: str) -> DataFrame:
    """Build an index of materialized ``lines`` with one row per block.

    Each row has the ``position`` and ``first_line_cols`` of the block's first line, and the number of
    preceding lines in the file (``lines_before``).
    """
    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_line_aggs = [
        min_by(name, "position").alias(name) for name in ("position", *first_line_cols)
    ]
    blocks = lines.groupBy("file", "block").agg(
        count("*").alias("lines"), *first_line_aggs
    )
    return stored(
        blocks.withColumn(
            "lines_before", coalesce(F.sum("lines").over(preceding_blocks), lit(0))
        )
    )


def with_line_numbers(lines: DataFrame, block_index: DataFrame) -> DataFrame:
    """Replace ``block`` and ``position`` with a 1-based ``line_no``.

    ``lines`` may be a subset, but ``block_index`` must come from `build_block_index` on all lines. Lines from
    part files written by `write_exports` get the ``file`` and line number they have in the full export.
    """
    offsets = block_index.select(
        "file", "block", (col("lines_before") + 1 - col("position")).alias("shift")
    )
    part_offset = coalesce(
        regexp_extract("file", _EXPORT_PART_PATTERN, 1).try_cast("bigint"), lit(0)
    )
    return (
        lines.join(offsets, ["file", "block"])
        .withColumn("line_no", col("position") + col("shift") + part_offset)
        .withColumn("file", regexp_replace("file", _EXPORT_PART_PATTERN, ""))
        .drop("block", "position", "shift")
    )


def write_exports(
    archive: DataFrame,
    folder: str,
    columns: Sequence[str],
    lines_per_part: int | None = None,
) -> None:
    """Write archived lines (``file_id``, ``line_no``, ``line_text``) as CSV files in a new folder.

    Each archived file becomes a subfolder of part files, so large files are processed in parallel. The first part
    starts with the file's original first line and later parts with a header built from ``columns``, so every part
    is a standalone CSV file. Each part's path encodes its line offset within the full file, so ``lines_per_part``
    does not affect results. By default it is sized to give each task a few parts.
    """
    num_partitions = shuffle_partitions(archive.sparkSession)
    if lines_per_part is None:
        lines_per_part = min(
            max(archive.count() // (4 * num_partitions), _MIN_PART_LINES),
            _MAX_PART_LINES,
        )
    lines = archive.withColumn("part", floor(col("line_no") / lines_per_part))
    preceding_parts = (
        Window.partitionBy("file_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parts = (
        lines.groupBy("file_id", "part")
        .agg(count("*").alias("lines"), F.min("line_no").alias("first_line"))
        .withColumn("lines_before", F.sum("lines").over(preceding_parts))
    )
    needs_header = isnotnull("lines_before") & (col("line_no") == col("first_line"))
    (
        lines.repartition(num_partitions, "file_id", "part")
        .join(parts, ["file_id", "part"])
        .withColumn("line_shift", coalesce(col("lines_before") - 1, lit(0)))
        .sortWithinPartitions("file_id", "line_shift", "line_no")
        .select(
            "file_id",
            "line_shift",
            concat_ws("\n", when(needs_header, ",".join(columns)), "line_text"),
        )
        .write.partitionBy("file_id", "line_shift")
        .text(folder)
    )
