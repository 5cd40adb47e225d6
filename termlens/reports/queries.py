"""Report entry points that read the portal tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from termlens.codebooks import FAILING
from termlens.reports import activity, teaching
from termlens.sources.tables import read_departments, read_logs


def department_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the departments that run courses on the portal."""
    return teaching.department_count(read_logs(spark, data_dir))


def course_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the courses on the portal."""
    return teaching.course_count(read_logs(spark, data_dir))


def courses_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by the number of courses they run."""
    return teaching.courses_per_department(
        read_logs(spark, data_dir), read_departments(spark, data_dir)
    )


def shared_course_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the courses taught by more than one department."""
    return teaching.shared_course_count(read_logs(spark, data_dir))


def shared_course_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the courses taught by multiple departments, with the department names."""
    return teaching.shared_course_departments(
        read_logs(spark, data_dir), read_departments(spark, data_dir)
    )


def most_shared_course_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean grade of the course shared by the most departments."""
    return teaching.most_shared_course_grade(
        read_logs(spark, data_dir), read_departments(spark, data_dir)
    )


def grade_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department with the most excellent students and the one with the most failing students."""
    return teaching.grade_leaders(
        read_logs(spark, data_dir), read_departments(spark, data_dir)
    )


def top_department_for_grade(
    spark: SparkSession, data_dir: str, grade: int = FAILING
) -> DataFrame:
    """Return the department with the most students who received the given grade (failing by default)."""
    leaders = teaching.grade_leaders(
        read_logs(spark, data_dir), read_departments(spark, data_dir), [grade]
    )
    return leaders.drop("category")


def students_per_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students who received each grade."""
    return activity.students_per_grade(read_logs(spark, data_dir))


def most_active_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student with the most events on the portal, and that student's mean grade."""
    return activity.most_active_student(read_logs(spark, data_dir))


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of events per log row for each week."""
    return activity.weekly_activity(read_logs(spark, data_dir))


def peak_week_by_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare state-funded and fee-paying students in the term's peak activity week."""
    return activity.peak_week_by_funding(read_logs(spark, data_dir))
