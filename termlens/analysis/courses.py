"""Per-course activity ranks, trends and retention.

A compulsory course can include every student, so these queries avoid sorting a course's enrolments in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    sequence,
    try_divide,
    when,
)

from termlens.enrolments import filter_calendar_rows, has_events, filter_valid_keys
from termlens.functions.numeric import sum_or_zero
from termlens.functions.weeks import is_calendar_week
from termlens.operators.ranking import with_running_totals
from termlens.schemas import ENROLMENT_KEY
from termlens.sources.scratch import checkpointed


def compute_activity_ranks(logs: DataFrame) -> DataFrame:
    """Rank enrolments by total events within each course, giving ties the same rank.

    Ranks are computed once per distinct total in a course and then joined back to the enrolments.
    """
    enrolments = checkpointed(
        filter_valid_keys(logs)
        .groupBy(*ENROLMENT_KEY)
        .agg(sum_or_zero("s_all").alias("events"))
    )
    frequencies = enrolments.groupBy("courseid", "events").agg(
        count("*").alias("tied"), F.sum("events").alias("mass")
    )
    class_size = col("tied_total")
    count_below = col("tied_before")
    ranks = with_running_totals(
        frequencies, ["courseid"], ["events"], ["tied", "mass"]
    ).select(
        "courseid",
        "events",
        class_size.alias("class_size"),
        (class_size - count_below - col("tied") + 1).alias("place"),
        (count_below / class_size).alias("share_below"),
        try_divide("events", col("mass_total") / class_size).alias("vs_course_mean"),
    )
    return enrolments.join(ranks, ["courseid", "events"]).select(
        "userid", *ranks.columns
    )


def compute_weekly_trend(logs: DataFrame) -> DataFrame:
    """Compute weekly events and active students per course, with change, 3-week moving average and running total."""
    course_window = Window.partitionBy("courseid").orderBy("num_week")
    active_students = count_distinct(when(has_events(), col("userid")))
    return (
        logs.filter(isnotnull("courseid") & is_calendar_week(col("num_week")))
        .groupBy("courseid", "num_week")
        .agg(
            sum_or_zero("s_all").alias("events"),
            active_students.alias("active_students"),
        )
        .withColumns(
            {
                "events_change": col("events")
                - F.max("events").over(course_window.rangeBetween(-1, -1)),
                "moving_avg": avg("events").over(course_window.rangeBetween(-2, 0)),
                "running_events": F.sum("events").over(course_window),
            }
        )
    )


def retention(logs: DataFrame) -> DataFrame:
    """For each course and week, count the students who have started and how many of them are active then or later.

    Enrolments are pre-aggregated into cohorts by first and last active week, which bounds the number of rows
    per course.
    """
    week = col("num_week")
    active_week = when(has_events(), week)
    cohorts = (
        filter_calendar_rows(logs)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.min(active_week).alias("first_active"),
            F.max(active_week).alias("last_active"),
            F.min(week).alias("first_week"),
            F.max(week).alias("last_week"),
        )
        .groupBy("courseid", "first_active", "last_active")
        .agg(
            count("*").alias("size"),
            F.min("first_week").alias("first_week"),
            F.max("last_week").alias("last_week"),
        )
    )
    course_window = Window.partitionBy("courseid")
    has_started = col("first_active") <= week
    return (
        cohorts.withColumn(
            "weeks",
            sequence(
                F.min("first_week").over(course_window),
                F.max("last_week").over(course_window),
            ),
        )
        .withColumn("num_week", explode("weeks"))
        .groupBy("courseid", "num_week")
        .agg(
            F.sum("size").alias("enrolled"),
            sum_or_zero(when(has_started, col("size"))).alias("started"),
            sum_or_zero(
                when(has_started & (col("last_active") >= week), col("size"))
            ).alias("retained"),
        )
        .withColumn("retention", try_divide("retained", "started"))
    )
