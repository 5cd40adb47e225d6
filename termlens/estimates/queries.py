"""Named queries that compute estimates and samples from a folder of portal tables."""

from pyspark.sql import DataFrame, SparkSession

from termlens.estimates import sampling, sketches
from termlens.sources.tables import read_departments, read_logs
from termlens.sources.warehouse import Warehouse


def approx_students_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct student and course counts per department."""
    return sketches.students_per_department(
        read_logs(spark, data_dir), read_departments(spark, data_dir)
    )


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store weekly sketches, then use them to estimate weekly, four-week and term-to-date active students."""
    weekly_sketches = sketches.weekly_student_sketches(read_logs(spark, data_dir))
    return sketches.estimate_weekly_reach(
        Warehouse.scratch(spark).publish("weekly_student_sketches", weekly_sketches)
    )


def approx_activity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the box plot quartiles for each week."""
    return sketches.estimate_weekly_quartiles(read_logs(spark, data_dir))


def approx_activity_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify enrolment activity as low, medium or high using approximate quartile thresholds."""
    return sketches.activity_category(read_logs(spark, data_dir))


def approx_busiest_courses(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Return the most frequent courses in the log, with estimated row counts."""
    return sketches.estimate_busiest_courses(read_logs(spark, data_dir), share)


def sample_enrolments_by_grade(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Take a deterministic sample of enrolments stratified by grade, one in ten by default."""
    return sampling.stratified_sample_by_grade(read_logs(spark, data_dir), one_in, seed)
