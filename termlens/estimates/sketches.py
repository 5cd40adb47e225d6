"""Approximate aggregations using Spark's mergeable sketches. Tasks shuffle one sketch per group instead of rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    when,
)

from termlens import codebooks, directory
from termlens.charts.boxplot import BOX_KEYS, QUARTILES, box_labels, get_plotted_values
from termlens.enrolments import has_events, filter_valid_keys
from termlens.functions.weeks import LAST_WEEK, is_calendar_week
from termlens.schemas import ENROLMENT_KEY
from termlens.sources.scratch import checkpointed

# 2**14 HyperLogLog registers: 16 KB at most, with a standard error under 1%.
_REGISTER_BITS = 14

# Quantile rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 500

# Frequent-item count error is at most 3.5 times the row count divided by this value.
_MAX_TRACKED_ITEMS = 10_000


def students_per_department(logs: DataFrame, departments: DataFrame) -> DataFrame:
    """Estimate distinct student and course counts per department name."""
    id_columns = {"students": "userid", "courses": "courseid"}
    return (
        logs.groupBy("depart")
        .agg(
            *[
                hll_sketch_agg(column, _REGISTER_BITS).alias(name)
                for name, column in id_columns.items()
            ]
        )
        .join(directory.get_all_names(departments).filter(isnotnull("name")), "depart")
        .groupBy("name")
        .agg(
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_columns
            ]
        )
    )


def weekly_student_sketches(logs: DataFrame) -> DataFrame:
    """Build a bounded-size HyperLogLog ``sketch`` of active students for each week."""
    return (
        logs.filter(
            isnotnull("userid") & is_calendar_week(col("num_week")) & has_events()
        )
        .groupBy("num_week")
        .agg(hll_sketch_agg("userid", _REGISTER_BITS).alias("sketch"))
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, rolling four-week and term-to-date active student counts."""

    def estimate_active_students(lookback_weeks: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(col("age") < lookback_weeks, col("sketch")))
        )

    return (
        sketches.select(
            "sketch",
            posexplode(sequence("num_week", lit(LAST_WEEK))).alias("age", "num_week"),
        )
        .groupBy("num_week")
        .agg(
            estimate_active_students(1).alias("week_students"),
            estimate_active_students(4).alias("four_week_students"),
            estimate_active_students(LAST_WEEK).alias("term_students"),
        )
        .filter(col("week_students") > 0)
    )


def estimate_weekly_quartiles(logs: DataFrame) -> DataFrame:
    """Estimate the box plot quartiles for each week, with an exact count of values."""
    quartiles = percentile_approx("value", list(QUARTILES.values()), _QUANTILE_ACCURACY)
    quartile_columns = [
        col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        get_plotted_values(logs.filter(isnotnull("num_week")), "num_week")
        .groupBy("num_week", *BOX_KEYS)
        .agg(count("*").alias("n"), quartiles.alias("quartiles"))
        .select("num_week", *box_labels(), "n", *quartile_columns)
    )


def activity_category(logs: DataFrame) -> DataFrame:
    """Classify enrolments by approximate quartiles of total events. Unlike in the mart, ties share a category."""
    total_events = col("total_events")
    totals = checkpointed(
        filter_valid_keys(logs)
        .filter(isnotnull("s_all"))
        .groupBy(*ENROLMENT_KEY)
        .agg(F.sum("s_all").alias("total_events"))
    )
    thresholds = totals.agg(
        percentile_approx(total_events, [0.25, 0.75], _QUANTILE_ACCURACY)
    ).first()[0]
    q1, q3 = (lit(threshold).cast("bigint") for threshold in thresholds or (None, None))
    category = (
        when(total_events <= q1, codebooks.LOW)
        .when(total_events > q3, codebooks.HIGH)
        .otherwise(codebooks.MEDIUM)
    )
    return totals.withColumns(
        {"low_cut": q1, "high_cut": q3, "activity_category": category}
    )


def estimate_busiest_courses(logs: DataFrame, share: float = 0.01) -> DataFrame:
    """Estimate row counts for every course with at least ``share`` of the log rows, and none with under half that."""
    top_k = math.ceil(2 / share)
    max_items_tracked = max(_MAX_TRACKED_ITEMS, 10 * top_k)
    frequent_items = call_function(
        "approx_top_k", "courseid", lit(top_k), lit(max_items_tracked)
    )
    return (
        logs.filter(isnotnull("courseid"))
        .agg(count("*").alias("all_rows"), frequent_items.alias("frequent"))
        .select("all_rows", inline("frequent").alias("courseid", "log_rows"))
        .filter(col("log_rows") >= 0.75 * share * col("all_rows"))
        .drop("all_rows")
    )
