"""Per-student and per-enrolment engagement over the term.

Windows and collected lists cover a single enrolment, after aggregation to one row per week.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lag,
    lead,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    transform,
    try_element_at,
)

from termlens import codebooks
from termlens.enrolments import (
    filter_calendar_rows,
    final_grade,
    has_events,
    filter_valid_keys,
    summarize,
    valid_grade,
)
from termlens.functions import weeks
from termlens.functions.numeric import sum_or_zero
from termlens.functions.ordering import nulls_last_sort_key
from termlens.operators.joins import join_lookup
from termlens.schemas import ENROLMENT_KEY
from termlens.sources.scratch import checkpointed

_STATE_COLUMNS = ("depart", "namer_level", "name_osno", "leveled")


def compute_student_term_summary(logs: DataFrame) -> DataFrame:
    """Summarize each student's courses, grades, failures, events, active weeks and most active course."""
    activity_sort_key = struct(-coalesce("s_all", lit(0)), "courseid")
    return (
        summarize(logs)
        .groupBy("userid")
        .agg(
            count("*").alias("courses"),
            avg(valid_grade()).alias("avg_grade"),
            count_if(final_grade() == codebooks.FAILING).alias("failed_courses"),
            sum_or_zero("s_all").alias("total_events"),
            weeks.week_set_size(weeks.week_set_union(col("active_weeks"))).alias(
                "active_weeks"
            ),
            F.min(activity_sort_key)["courseid"].alias("top_course"),
        )
    )


def compute_consistency_by_classmate_weeks(logs: DataFrame) -> DataFrame:
    """Compute the min, max and mean ratio of an enrolment's active weeks to each classmate's logged weeks.

    The numerator is constant per enrolment, so the min, max and mean reciprocal of each course's denominators
    are sufficient. This avoids a self-join on course.
    """
    logged_weeks = col("logged_weeks")
    active_weeks = col("active_weeks")
    week_counts = [
        weeks.week_set_size(col(name)).alias(name)
        for name in ("logged_weeks", "active_weeks")
    ]
    enrolments = checkpointed(
        summarize(logs.filter(isnotnull("num_week"))).select(
            *ENROLMENT_KEY, *week_counts
        )
    )
    course_stats = enrolments.groupBy("courseid").agg(
        count("*").alias("classmates"),
        F.max(logged_weeks).alias("most_weeks"),
        F.min(logged_weeks).alias("fewest_weeks"),
        avg(1 / logged_weeks).alias("mean_reciprocal"),
    )
    return (
        join_lookup(enrolments, course_stats, ["courseid"])
        .filter(active_weeks > 0)
        .select(
            *ENROLMENT_KEY,
            logged_weeks,
            active_weeks,
            "classmates",
            (active_weeks / col("most_weeks")).alias("lowest_score"),
            (active_weeks / col("fewest_weeks")).alias("highest_score"),
            (active_weeks * col("mean_reciprocal")).alias("mean_score"),
        )
    )


def build_enrolment_history(logs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each enrolment's department, grade, funding and level.

    Conflicting rows within a week resolve to the maximum state. Missing weeks do not end a period.
    """
    enrolment_window = Window.partitionBy(*ENROLMENT_KEY).orderBy("num_week")
    unbounded_window = enrolment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weekly_states = (
        filter_valid_keys(logs)
        .filter(isnotnull("num_week"))
        .groupBy(*ENROLMENT_KEY, "num_week")
        .agg(F.max(nulls_last_sort_key(*_STATE_COLUMNS)).alias("state"))
    )
    period_starts = weekly_states.withColumns(
        {
            "unchanged": col("state").eqNullSafe(lag("state").over(enrolment_window)),
            "week_before": lag("num_week").over(enrolment_window),
            "last_week": F.max("num_week").over(unbounded_window),
        }
    ).filter(~col("unchanged"))
    end_week = lead("week_before").over(enrolment_window)
    return period_starts.select(
        *ENROLMENT_KEY,
        row_number().over(enrolment_window).alias("period_no"),
        col("num_week").alias("from_week"),
        coalesce(end_week, "last_week").alias("to_week"),
        *[col(f"state.{name}") for name in _STATE_COLUMNS],
        end_week.isNull().alias("is_current"),
    )


def compute_inactivity_streaks(logs: DataFrame) -> DataFrame:
    """Compute each enrolment's idle weeks, streak count and longest streak. A missing week ends a streak."""
    week, idle_mask = col("num_week"), col("idle")

    def streak_sort_key(streak: Column) -> Column:
        start = streak["from_week"]
        return struct(
            (start - streak["to_week"] - 1).alias("negated_length"),
            start.alias("start"),
        )

    return (
        filter_calendar_rows(logs)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            weeks.week_mask(week)
            .bitwiseXOR(weeks.week_mask(week, has_events()))
            .alias("idle")
        )
        .filter(idle_mask != 0)
        .withColumn(
            "longest",
            array_min(transform(weeks.get_week_runs(idle_mask), streak_sort_key)),
        )
        .select(
            *ENROLMENT_KEY,
            bit_count(idle_mask).alias("idle_weeks"),
            weeks.count_week_runs(idle_mask).alias("streaks"),
            (-col("longest.negated_length")).alias("longest_streak"),
            col("longest.start").alias("from_week"),
        )
    )


def build_weekly_activity_matrix(logs: DataFrame) -> DataFrame:
    """Build an array of weekly event counts per enrolment, from its first to last week. Missing counts are null."""
    week_range = sequence("first_week", "last_week")
    return (
        filter_calendar_rows(logs)
        .groupBy(*ENROLMENT_KEY, "num_week")
        .agg(F.sum("s_all").alias("events"))
        .groupBy(*ENROLMENT_KEY)
        .agg(
            F.min("num_week").alias("first_week"),
            F.max("num_week").alias("last_week"),
            map_from_entries(collect_list(struct("num_week", "events"))).alias(
                "by_week"
            ),
        )
        .withColumn(
            "weekly_events",
            transform(week_range, lambda week: try_element_at("by_week", week)),
        )
        .drop("by_week")
    )
