"""Mart queries that run against a directory of portal tables."""

from pyspark.sql import DataFrame, SparkSession

from termlens.mart import history, rollups
from termlens.sources.tables import read_departments, read_feed, read_logs
from termlens.sources.warehouse import Warehouse


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's size, grades, failure rate, activity and count of never-active enrolments."""
    return rollups.department_scorecard(
        read_logs(spark, data_dir), read_departments(spark, data_dir)
    )


def grade_by_activity_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final grade distribution for the low, medium and high activity categories."""
    return rollups.grade_by_activity_category(read_logs(spark, data_dir))


def stale_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the department, semester, year and grade values that would remain stale after a refresh from the feed."""
    return rollups.find_stale_base_fields(
        read_logs(spark, data_dir), read_feed(spark, data_dir)
    )


def backfill_activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each enrolment's activity measures and category as of every week of the term."""
    return history.publish_activity_history(
        Warehouse.scratch(spark), read_logs(spark, data_dir)
    )
