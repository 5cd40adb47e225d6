"""Activity breakdowns by student segment and by week relative to the assessment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    try_divide,
    weekofyear,
)

from termlens import codebooks
from termlens.enrolments import has_events
from termlens.functions.weeks import is_calendar_week
from termlens.operators.keys import any_null

_HIERARCHY = ("leveled", "kurs", "name_osno")


def compute_activity_rollup(logs: DataFrame) -> DataFrame:
    """Roll up student and event counts by level, year and funding; ``depth`` is the number of grouping columns.

    Logs are pre-aggregated per student, so the rollup expands student-level rows rather than raw log rows.
    """
    measures = {
        "log_rows": F.sum("rows"),
        "students": count_distinct("userid"),
        "events": F.sum("events"),
        "avg_events": try_divide(F.sum("events"), F.sum("counted_rows")),
    }
    depth = len(_HIERARCHY) - bit_count(grouping_id())
    return (
        logs.groupBy(*_HIERARCHY, "userid")
        .agg(
            count("*").alias("rows"),
            F.sum("s_all").alias("events"),
            count("s_all").alias("counted_rows"),
        )
        .rollup(*_HIERARCHY)
        .agg(
            depth.alias("depth"),
            *[measure.alias(name) for name, measure in measures.items()]
        )
        .select("depth", *_HIERARCHY, *measures)
    )


def compute_activity_around_assessment(logs: DataFrame) -> DataFrame:
    """Aggregate activity by grade and offset from the assessment's ISO week; negative offsets are earlier weeks."""
    week_offset = col("num_week") - weekofyear("date_vatt")
    return (
        logs.filter(
            is_calendar_week(col("num_week"))
            & col("namer_level").isin(*codebooks.GRADES)
        )
        .filter(~any_null(["date_vatt", "s_all"]))
        .groupBy(week_offset.alias("week_offset"), col("namer_level").alias("grade"))
        .agg(
            count("*").alias("log_rows"),
            avg("s_all").alias("avg_events"),
            avg(has_events().cast("int")).alias("active_share"),
        )
    )
