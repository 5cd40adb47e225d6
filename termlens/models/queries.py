"""Named queries that fit the models to a directory of portal tables."""

from pyspark.sql import DataFrame, SparkSession

from termlens.models import difficulty, forecast, grades, profiles
from termlens.sources.tables import read_logs


def grade_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the association between each kind of activity and the grade, controlling for the other kinds."""
    return grades.fit_grade_regression(read_logs(spark, data_dir))


def predict_final_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict grades for holdout and ungraded enrolments from the term's activity."""
    return grades.predict_final_grade(read_logs(spark, data_dir))


def predict_failing_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout enrolment's failure probability from its first four weeks, as an early warning."""
    return grades.predict_failures(read_logs(spark, data_dir))


def warn_ungraded_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the early-warning failure probability for enrolments that have no grade yet."""
    return grades.predict_ungraded_failures(read_logs(spark, data_dir))


def forecast_weekly_activity(
    spark: SparkSession, data_dir: str, target_week: int = 20
) -> DataFrame:
    """Forecast each enrolment's event count in ``target_week`` from the preceding weeks."""
    return forecast.forecast_week(read_logs(spark, data_dir), target_week)


def cluster_activity_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster students by the distribution of their activity over the term."""
    return profiles.cluster_profiles(read_logs(spark, data_dir), clusters)


def course_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the grade that an average student would get in each course."""
    return difficulty.estimate_course_difficulty(read_logs(spark, data_dir))
