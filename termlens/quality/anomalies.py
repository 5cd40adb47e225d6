"""Anomaly detection for well-formed but implausible values."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    when,
    xxhash64,
)

from termlens.enrolments import filter_valid_keys
from termlens.functions.numeric import finite_or_null
from termlens.functions.weeks import FIRST_WEEK, is_calendar_week
from termlens.operators.quantiles import exact_quantiles
from termlens.operators.reshape import explode_records
from termlens.schemas import AVERAGES, COUNTERS, ENROLMENT_KEY, WEEK_KEY
from termlens.sources.scratch import checkpointed

# The portal rounds its averages to four decimals.
_ROUNDING_TOLERANCE = 1e-4

# A history is a group of rows validated together: all of an enrolment's calendar weeks, or one of its invalid weeks.
_HISTORY_KEY = (*ENROLMENT_KEY, "stretch")
_SAMPLES_PER_TASK = 100


def audit_portal_averages(logs: DataFrame, rows_per_task: int = 250_000) -> DataFrame:
    """For each of the portal's running averages, count the enrolment-weeks where it is inconsistent with its counter.

    Duplicate values within a week count once. An average is consistent if it equals the running mean of the logged
    counts. A mismatch is reported as contradicted if every week since the enrolment's first has exactly one distinct
    count, or if the average is not between the previous week's average and the current count, as any running mean
    must be. Other mismatches are ``undecided_weeks``, as are weeks with conflicting or missing counts or averages and
    weeks outside the calendar.

    Each task groups and sorts about ``rows_per_task`` rows, regardless of the size of the log.
    """
    week = col("num_week")
    in_calendar = coalesce(is_calendar_week(week), lit(False))
    history_window = Window.partitionBy(*_HISTORY_KEY).orderBy(week)

    def unique_or_null(value: Column) -> Column:
        return when(F.min(value) == F.max(value), F.min(value))

    def is_inconsistent(counter: str, average: str) -> Column:
        count, mean = col(counter), col(average)
        prev_mean = when(
            lag(week).over(history_window) == week - 1, lag(mean).over(history_window)
        )
        out_of_bounds = (mean < least(count, prev_mean) - _ROUNDING_TOLERANCE) | (
            mean > greatest(count, prev_mean) + _ROUNDING_TOLERANCE
        )
        has_no_gaps = (
            F.count(count).over(history_window)
            == week - F.min(week).over(history_window) + 1
        )
        return (
            when(~in_calendar | count.isNull() | mean.isNull(), None)
            .when(
                F.abs(mean - avg(count).over(history_window)) <= _ROUNDING_TOLERANCE,
                False,
            )
            .when(has_no_gaps | (prev_mean.isNotNull() & out_of_bounds), True)
            .alias(average)
        )

    counts = explode_records(
        {
            "metric": average,
            "checked_weeks": F.count(average),
            "contradicted_weeks": count_if(average),
            "undecided_weeks": count_if(isnull(average)),
        }
        for average in AVERAGES
    )
    return (
        repartition_histories(logs, rows_per_task)
        .groupBy(*_HISTORY_KEY, week)
        .agg(
            *[unique_or_null(col(name)).alias(name) for name in (*COUNTERS, *AVERAGES)]
        )
        .select(*map(is_inconsistent, COUNTERS, AVERAGES))
        .select(counts)
    )


def repartition_histories(logs: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition the weekly counters and finite averages by history key into partitions of roughly equal size.

    Most weeks are logged once, so map-side aggregation would hold a whole input split in memory without reducing the
    shuffle. Only skewed histories are pre-aggregated: each of their weeks is reduced to two rows holding the minimum
    and maximum values, which are equal if and only if all the original rows agree.
    """
    week = col("num_week")
    week_group = (
        when(is_calendar_week(week), FIRST_WEEK).otherwise(week).alias("stretch")
    )
    averages = [finite_or_null(col(name)).alias(name) for name in AVERAGES]
    df = filter_valid_keys(logs).select(*WEEK_KEY, week_group, *COUNTERS, *averages)
    history_hash = xxhash64(*_HISTORY_KEY)
    if hot_keys := _estimate_hot_keys(df, history_hash, rows_per_task):
        min_max_rows = explode_records(
            {name: agg(name) for name in (*COUNTERS, *AVERAGES)}
            for agg in (F.min, F.max)
        )
        preaggregated_df = (
            df.filter(history_hash.isin(hot_keys))
            .groupBy(*_HISTORY_KEY, week)
            .agg(min_max_rows)
        )
        df = df.filter(~history_hash.isin(hot_keys)).unionByName(preaggregated_df)
    num_partitions = max(
        math.ceil(logs.count() / rows_per_task),
        logs.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *_HISTORY_KEY)


def _estimate_hot_keys(df: DataFrame, key: Column, rows_per_task: int) -> list[int]:
    """Return the keys with roughly ``rows_per_task`` rows or more. Sampling error only affects partition balance."""
    fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    sample_counts = (
        df.select(key.alias("key")).sample(fraction, seed=0).groupBy("key").count()
    )
    return [
        row.key
        for row in sample_counts.filter(
            col("count") > fraction * rows_per_task
        ).collect()
    ]


def find_activity_outliers(logs: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return the students whose mean events per log row exceed the upper fence, ``Q3 + iqr_multiplier * IQR``.

    These may be scripted accounts, which would top the most active student report and inflate
    every mean.
    """
    students = checkpointed(
        logs.filter(isnotnull("userid") & isnotnull("s_all"))
        .groupBy("userid")
        .agg(F.sum("s_all").alias("total_events"), avg("s_all").alias("avg_events"))
    )
    value_counts = students.groupBy(col("avg_events").alias("value")).count()
    quartiles = exact_quantiles(value_counts, [], {"q1": 0.25, "q3": 0.75})
    upper_fence = quartiles.select(
        col("q3") + iqr_multiplier * (col("q3") - col("q1"))
    ).scalar()
    return students.withColumn("fence", upper_fence).filter(
        col("avg_events") > col("fence")
    )
