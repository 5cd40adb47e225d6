"""Readers for the portal tables, each stored as ``NAME.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from termlens import schemas

SCHEMAS = {
    "user_logs": schemas.LOGS,
    "user_logs_loose": schemas.LOOSE_LOGS,
    "user_logs_staging": schemas.STAGED_LOGS,
    "log_feed": schemas.FEED,
    "log_csv_lines": schemas.CSV_LINES,
    "departments": schemas.DEPARTMENTS,
    "department_csv_lines": schemas.CSV_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from the Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed weekly activity log."""
    return read_table(spark, data_dir, "user_logs")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message feed of late-arriving, updated and new log rows, including duplicate deliveries."""
    return read_table(spark, data_dir, "log_feed")


def read_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the department directory."""
    return read_table(spark, data_dir, "departments")
