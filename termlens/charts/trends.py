"""Weekly activity trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from termlens import codebooks
from termlens.functions.labels import decode_with_fallback
from termlens.operators.keys import any_null
from termlens.operators.tallies import mean, total


def stacked_weekly_activity(logs: DataFrame) -> DataFrame:
    """Sum events per semester, week and year of study; ``stack_top`` is the running total across years."""
    keys = ["num_sem", "num_week", "kurs"]
    return (
        logs.filter(~any_null(keys))
        .groupBy(*keys)
        .agg(coalesce(total(logs, "s_all"), lit(0)).alias("events"))
        .withColumn(
            "stack_top",
            F.sum("events").over(
                Window.partitionBy("num_sem", "num_week").orderBy("kurs")
            ),
        )
    )


def weekly_activity_by_year(logs: DataFrame) -> DataFrame:
    """Compute mean events per week and year of study."""
    label = decode_with_fallback(
        col("kurs"), codebooks.STUDY_YEARS, codebooks.STUDY_YEAR_SUFFIX
    )
    return _compute_weekly_means(logs, "kurs").select(
        "num_week", "kurs", label.alias("kurs_name"), "avg_events"
    )


def weekly_activity_by_grade(logs: DataFrame) -> DataFrame:
    """Compute mean events per week and grade, using the grade recorded on each log row."""
    weekly_means = _compute_weekly_means(logs, "namer_level").withColumnRenamed(
        "namer_level", "grade"
    )
    label = decode_with_fallback(col("grade"), codebooks.GRADES)
    return weekly_means.select(
        "num_week", "grade", label.alias("grade_name"), "avg_events"
    )


def _compute_weekly_means(logs: DataFrame, group_col: str) -> DataFrame:
    keys = ["num_week", group_col]
    return (
        logs.filter(~any_null(keys))
        .groupBy(*keys)
        .agg(mean(logs, "s_all").alias("avg_events"))
    )
