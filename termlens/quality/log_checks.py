"""Rule validation, deduplication and gap detection for the weekly log."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    inline,
    isnull,
    least,
    lit,
)

from termlens import codebooks, directory
from termlens.enrolments import filter_calendar_rows
from termlens.functions import weeks
from termlens.functions.numeric import finite_or_null
from termlens.operators.joins import join_lookup
from termlens.operators.keys import any_null, deduplicate_by_key
from termlens.operators.reshape import explode_records
from termlens.schemas import (
    AVERAGES,
    COUNTERS,
    ENROLMENT_KEY,
    EVENT_KINDS,
    LOGS,
    WEEK_KEY,
)


def _build_rules() -> dict[str, Column]:
    """Map each rule name to a condition that is true for the rows that violate it."""

    def is_null_or_out_of_range(column: str, codes: Iterable[int]) -> Column:
        return isnull(column) | ~col(column).between(min(codes), max(codes))

    event_sum = sum(coalesce(col(kind).cast("bigint"), lit(0)) for kind in EVENT_KINDS)
    return {
        "null_id": any_null(ENROLMENT_KEY),
        "bad_week": is_null_or_out_of_range(
            "num_week", (weeks.FIRST_WEEK, weeks.LAST_WEEK)
        ),
        "null_counter": any_null(COUNTERS),
        "negative_counter": least(*COUNTERS) < 0,
        "parts_exceed_total": col("s_all") < event_sum,
        "bad_average": reduce(
            or_, [finite_or_null(col(average)).isNull() for average in AVERAGES]
        ),
        "bad_grade": is_null_or_out_of_range("namer_level", codebooks.GRADES),
        "bad_funding": is_null_or_out_of_range("name_osno", codebooks.FUNDING),
        "bad_level": is_null_or_out_of_range("leveled", codebooks.LEVELS),
        "bad_year": is_null_or_out_of_range("kurs", codebooks.STUDY_YEARS),
        "unknown_department": isnull("directory_rows"),
    }


def audit_rules(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Count the failing and checked log rows for each rule in a single scan."""
    counts = explode_records(
        {
            "rule": rule,
            "failing_rows": count_if(failure_condition),
            "checked_rows": count("*"),
        }
        for rule, failure_condition in _build_rules().items()
    )
    return join_lookup(
        logs, directory.count_rows_per_code(departments), ["depart"], "left"
    ).select(counts)


def dedupe_weeks(logs: DataFrame) -> DataFrame:
    """Deduplicate by student, course and week, keeping the row with the most events.

    Ties are broken by the remaining columns in descending order.
    """
    return deduplicate_by_key(
        logs,
        WEEK_KEY,
        [desc_nulls_last(name) for name in LOGS.names if name not in WEEK_KEY],
    )


def missing_weeks(logs: DataFrame) -> DataFrame:
    """Return one row for each gap between two logged weeks of an enrolment."""
    missing_mask = weeks.invert_week_mask(col("logged"))
    return (
        filter_calendar_rows(logs)
        .groupBy(*ENROLMENT_KEY)
        .agg(weeks.week_mask(col("num_week")).alias("logged"))
        .filter(weeks.count_week_runs(col("logged")) > 1)
        .select(*ENROLMENT_KEY, inline(weeks.get_week_runs(missing_mask)))
        .filter(
            (col("from_week") > weeks.FIRST_WEEK) & (col("to_week") < weeks.LAST_WEEK)
        )
        .withColumn("missing_weeks", col("to_week") - col("from_week") + 1)
    )
