"""Named queries that compute chart datasets from a folder of portal tables."""

from pyspark.sql import DataFrame, SparkSession

from termlens.charts import boxplot, funnels, headcounts, trends
from termlens.sources.tables import read_departments, read_logs


def students_per_semester(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per semester for the bar and scatter charts."""
    return headcounts.students_per_semester(read_logs(spark, data_dir))


def students_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per department, ranked in ascending order, for the bar chart."""
    return headcounts.students_per_department(
        read_logs(spark, data_dir), read_departments(spark, data_dir)
    )


def department_size_vs_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's student count and mean grade for the scatter chart."""
    return headcounts.department_size_vs_grade(
        read_logs(spark, data_dir), read_departments(spark, data_dir)
    )


def stacked_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum weekly events per semester, stacked by year of study, for the area chart."""
    return trends.stacked_weekly_activity(read_logs(spark, data_dir))


def weekly_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weekly events by year of study for the trend chart."""
    return trends.weekly_activity_by_year(read_logs(spark, data_dir))


def weekly_activity_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean weekly events by grade for the trend chart."""
    return trends.weekly_activity_by_grade(read_logs(spark, data_dir))


def funnel_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean course views, quiz views and submissions by education level."""
    return funnels.funnel_by_level(read_logs(spark, data_dir))


def funnel_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean course views, quiz views and submissions by grade, also as percentages of course views."""
    return funnels.funnel_by_grade(read_logs(spark, data_dir))


def melt_activity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot three activity averages to long format, labelled by funding type, for charting tools."""
    return boxplot.melt_metrics(read_logs(spark, data_dir))


def activity_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for three activity averages by funding type."""
    return boxplot.compute_box_stats(read_logs(spark, data_dir))


def activity_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers beyond the box plot's whiskers."""
    return boxplot.find_box_outliers(read_logs(spark, data_dir))
