"""Data quality checks that run on a folder of portal tables."""

from pyspark.sql import DataFrame, SparkSession
from termlens.operators.keys import find_key_violations
from termlens.quality import anomalies, directory_checks, log_checks
from termlens.schemas import WEEK_KEY
from termlens.sources.tables import read_departments, read_logs


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log rows that violate each documented data quality rule."""
    return log_checks.audit_rules(
        read_logs(spark, data_dir), read_departments(spark, data_dir)
    )


def log_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (student, course, week) keys that are duplicated or contain nulls."""
    return find_key_violations(read_logs(spark, data_dir), WEEK_KEY)


def dedupe_weekly_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log by student, course and week, keeping the entire row with the most events."""
    return log_checks.dedupe_weeks(read_logs(spark, data_dir))


def missing_log_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each enrolment's weekly rows, which reduce the denominators of the mart's ratios."""
    return log_checks.missing_weeks(read_logs(spark, data_dir))


def department_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log's department codes with the directory."""
    return directory_checks.audit_department_codes(
        read_logs(spark, data_dir), read_departments(spark, data_dir)
    )


def lookalike_department_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate department names that split one department's metrics in the reports."""
    return directory_checks.find_near_duplicate_names(
        read_logs(spark, data_dir), read_departments(spark, data_dir)
    )


def portal_average_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inconsistencies between the counters and the portal's running averages, which the box plot uses."""
    return anomalies.audit_portal_averages(read_logs(spark, data_dir))


def unusually_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with unusually high activity, which may indicate scripted accounts."""
    return anomalies.find_activity_outliers(read_logs(spark, data_dir))
