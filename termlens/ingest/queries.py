"""Load and type repair queries for a directory of portal tables. Writes go to a scratch warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termlens import schemas
from termlens.ingest.repair import TypeRepair, coerce_activity, compute_repaired_mean
from termlens.sources.csv_files import write_exports
from termlens.sources.scratch import make_scratch_folder
from termlens.sources.tables import read_as_stored, read_table
from termlens.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def restore_exports(
    spark: SparkSession, data_dir: str, archive_table: str, schema: StructType
) -> str:
    """Write a table of archived lines as multipart CSV exports and return their scratch directory."""
    export_dir = f"{make_scratch_folder(spark, 'exports')}/{archive_table}"
    write_exports(read_table(spark, data_dir, archive_table), export_dir, schema.names)
    return export_dir


def repair_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the type repair of the loosely typed log, logging the types and whether a strict repair would fail."""
    repair = TypeRepair(read_as_stored(spark, data_dir, "user_logs_loose"))
    for name, source_type, target_type in repair.column_types():
        logger.info("%s: %s -> %s", name, source_type, target_type)
    logger.info(
        "a strict repair would %s",
        "stop on a bad value" if repair.would_fail() else "succeed",
    )
    return repair.rows()


def type_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's source and target types and the number of values that fail to convert."""
    return TypeRepair(read_as_stored(spark, data_dir, "user_logs_loose")).report()


def mean_repaired_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall mean of the weekly activity average once its decimal commas are repaired."""
    return compute_repaired_mean(read_table(spark, data_dir, "user_logs_loose"))


def coerce_activity_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the staged activity columns to numbers, setting unparseable values to null."""
    return coerce_activity(read_table(spark, data_dir, "user_logs_staging"))
