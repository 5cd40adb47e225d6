"""End-to-end jobs that read a folder of portal tables and write to a scratch warehouse."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from termlens import schemas
from termlens.ingest.queries import restore_exports
from termlens.mart.history import count_column_changes
from termlens.plans import publishing
from termlens.plans.deployment import deploy
from termlens.sources.scratch import make_scratch_folder, stored
from termlens.sources.tables import read_departments, read_feed, read_logs
from termlens.sources.warehouse import Warehouse

# Default run times: the night the spring term's log was loaded, and the night after its feed closed.
FIRST_RUN = datetime(2024, 6, 30, 2)
LAST_RUN = datetime(2024, 7, 8, 2)

DATABASE_MART = "portal.student_performance"


def csv_to_student_mart(
    spark: SparkSession, data_dir: str, run_time: datetime = FIRST_RUN
) -> DataFrame:
    """Load the log and directory exports into typed tables, then build the mart from them."""
    log_folder = restore_exports(spark, data_dir, "log_csv_lines", schemas.LOGS)
    directory_folder = restore_exports(
        spark, data_dir, "department_csv_lines", schemas.DEPARTMENTS
    )
    return deploy(
        Warehouse.scratch(spark), log_folder, directory_folder, run_time, multipart=True
    )


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all reports as tables and return their headline metrics."""
    logs = read_logs(spark, data_dir)
    departments = read_departments(spark, data_dir)
    return publishing.publish_reports(Warehouse.scratch(spark), logs, departments)


def publish_chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard datasets as tables and return their row counts."""
    logs = read_logs(spark, data_dir)
    departments = read_departments(spark, data_dir)
    return publishing.publish_chart_datasets(
        Warehouse.scratch(spark), logs, departments
    )
