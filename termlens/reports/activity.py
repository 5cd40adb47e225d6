"""Reports on student grades and activity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc_nulls_first,
    isnotnull,
    when,
)

from termlens import codebooks
from termlens.functions.labels import decode
from termlens.operators.tallies import mean, compute_partial_aggregates, total
from termlens.sources.scratch import checkpointed

PEAK_WEEK_MEANS = {
    "s_all": "avg_events",
    "s_course_viewed": "avg_course_views",
    "s_q_attempt_viewed": "avg_quiz_views",
}


def students_per_grade(logs: DataFrame) -> DataFrame:
    """Count distinct students per grade code. A student with several grades is counted under each."""
    return logs.groupBy(col("namer_level").alias("grade")).agg(
        count_distinct("userid").alias("students")
    )


def most_active_student(logs: DataFrame) -> DataFrame:
    """Return the student with the most events, along with the mean grade across their log rows."""
    avg_grade = when(isnotnull("userid"), mean(logs, "namer_level"))
    return (
        logs.groupBy("userid")
        .agg(total(logs, "s_all").alias("total_events"), avg_grade.alias("avg_grade"))
        .orderBy(desc_nulls_first("total_events"), asc_nulls_last("userid"))
        .limit(1)
    )


def weekly_activity(logs: DataFrame) -> DataFrame:
    """Compute the mean number of events per log row for each week."""
    return logs.groupBy("num_week").agg(mean(logs, "s_all").alias("avg_events"))


def peak_week(weekly_df: DataFrame) -> DataFrame:
    """Return the ``num_week`` with the highest mean event count in a `weekly_activity` report."""
    return (
        weekly_df.orderBy(desc_nulls_first("avg_events"), asc_nulls_last("num_week"))
        .limit(1)
        .select("num_week")
    )


def peak_week_by_funding(logs: DataFrame) -> DataFrame:
    """Compute mean events, course views and quiz views per funding code for the peak week, in a single scan."""
    aggregates = checkpointed(
        compute_partial_aggregates(
            logs, ["num_week", "name_osno"], list(PEAK_WEEK_MEANS)
        )
    )
    funding = decode(col("name_osno"), codebooks.FUNDING, codebooks.UNSPECIFIED)
    return (
        aggregates.join(peak_week(weekly_activity(aggregates)), "num_week", "left_semi")
        .groupBy("name_osno", funding.alias("funding"), "num_week")
        .agg(
            *[
                mean(aggregates, counter).alias(name)
                for counter, name in PEAK_WEEK_MEANS.items()
            ]
        )
    )
