"""Exploratory queries on the log table in a directory of portal tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termlens.explore.inspection import profile_columns, run_sql, sample_rows
from termlens.sources.tables import read_as_stored, read_departments, read_logs

ASSESSMENT_KINDS_REPORT = """
    SELECT name_vatt, name_formopril,
           count(*) AS log_rows, count(DISTINCT userid) AS students, avg(namer_level) AS avg_grade
    FROM user_logs LEFT SEMI JOIN departments ON depart = id
    GROUP BY name_vatt, name_formopril
"""


def preview_logs(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return up to ``rows`` arbitrary log rows as a preview."""
    return read_logs(spark, data_dir).limit(rows)


def sample_log_rows(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of log rows."""
    return sample_rows(read_logs(spark, data_dir), size, seed)


def profile_log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's row count and each column's type and count of non-missing values."""
    return profile_columns(read_as_stored(spark, data_dir, "user_logs"))


def logs_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join logs to departments and return the student, course and department name for every match."""
    joined_df = read_logs(spark, data_dir).join(
        read_departments(spark, data_dir), col("depart") == col("id")
    )
    return joined_df.select("userid", "courseid", "name")


def run_sql_report(
    spark: SparkSession, data_dir: str, statement: str = ASSESSMENT_KINDS_REPORT
) -> DataFrame:
    """Run SQL against ``user_logs`` and ``departments``; defaults to a report by assessment type."""
    tables = {
        "user_logs": read_logs(spark, data_dir),
        "departments": read_departments(spark, data_dir),
    }
    return run_sql(spark, statement, tables)
