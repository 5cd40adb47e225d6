"""Replay a stored table through a streaming job for backfills or testing."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termlens.sources.scratch import make_scratch_folder
from termlens.sources.tables import read_table, table_path
from termlens.streaming.job import (
    MAX_FILES_PER_BATCH,
    StreamJob,
    estimate_state_partitions,
)

DEFAULT_NUM_BATCHES = 3


def files_per_batch(df: DataFrame, batches: int) -> int:
    """Return the per-batch file limit needed to read a table in at least ``batches`` micro-batches."""
    return min(max(len(df.inputFiles()) // batches, 1), MAX_FILES_PER_BATCH)


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    make_job: Callable[[DataFrame, str], StreamJob],
    batches: int,
) -> DataFrame:
    """Stream the table ``table_name`` through ``make_job(stream, folder)`` and return the job's final output.

    Micro-batches consume whole files, so a table with too few files is first copied into smaller ones, preserving
    row order.
    """
    df = read_table(spark, data_dir, table_name)
    source_path = table_path(data_dir, table_name)
    if len(df.inputFiles()) < max(batches, 2):
        source_path = make_scratch_folder(spark, table_name)
        df.write.mode("append").option(
            "maxRecordsPerFile", math.ceil(df.count() / batches)
        ).parquet(source_path)
        df = spark.read.schema(df.schema).parquet(source_path)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch(df, batches)
    )
    return make_job(
        reader.parquet(source_path), make_scratch_folder(spark, "stream")
    ).catch_up(estimate_state_partitions(df))
