"""Mart history: weekly activity snapshots over the term, and changes between stored versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    count_if,
    dense_rank,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    map_from_arrays,
    max_by,
    nullif,
    sequence,
    struct,
    when,
    xxhash64,
)

from termlens.enrolments import filter_calendar_rows, has_events
from termlens.functions.numeric import decimal_ratio
from termlens.functions.weeks import LAST_WEEK, week_mask
from termlens.mart.contents import KEY_FIELDS, with_activity_category
from termlens.operators.reshape import explode_records
from termlens.schemas import MART, MART_KEY
from termlens.session import shuffle_partitions
from termlens.sources.warehouse import Warehouse

HISTORY_TABLE = "activity_history"

# An enrolment with over 1 / _MAX_HOT_KEYS of the log rows would skew its task. At most this many such keys can exist.
_MAX_HOT_KEYS = 1000


def publish_activity_history(
    warehouse: Warehouse, logs: DataFrame, table: str = HISTORY_TABLE
) -> DataFrame:
    """Overwrite ``table`` with the `activity_history` of the logs and return the published table."""
    return warehouse.publish(table, activity_history(logs))


def activity_history(logs: DataFrame) -> DataFrame:
    """Compute each enrolment's activity measures and category as of every calendar week in the logs.

    An enrolment appears from its first week on, forward-filled through gaps and past its last row. The logs are
    shuffled once, by enrolment, and running aggregates produce all snapshots. The previous category is derived from
    the previous total and the previous snapshot's quartiles, so labelling the snapshots needs no reshuffle.
    """
    week = col("num_week")
    as_of_week = col("as_of_week")
    calendar_logs = filter_calendar_rows(logs).withColumnsRenamed(
        {source: name for name, source in KEY_FIELDS.items()}
    )
    snapshot_weeks, hot_key_hashes = _find_weeks_and_hot_keys(calendar_logs)

    window = Window.partitionBy(*MART_KEY).orderBy("num_week")
    # Null counts rank highest, and ties go to the earlier week.
    peak_rank = struct(isnull("s_all"), "s_all", -week)
    running_totals = _partition_by_enrolment(calendar_logs, hot_key_hashes).select(
        *MART_KEY,
        week,
        F.sum("events").over(window).alias("total_events"),
        F.sum("events")
        .over(window.rangeBetween(Window.unboundedPreceding, -1))
        .alias("total_before"),
        dense_rank().over(window).alias("weeks"),
        nullif(bit_count(week_mask(week, has_events()).over(window)), lit(0)).alias(
            "active_weeks"
        ),
        max_by(week, peak_rank).over(window).alias("peak_activity_week"),
        lead(week, default=LAST_WEEK + 1).over(window).alias("next_week"),
    )
    # Rows in the same week share their running totals. Keep the last and forward-fill to the enrolment's next week.
    forward_filled = running_totals.filter(week < col("next_week")).withColumn(
        "as_of_week", explode(sequence(week, col("next_week") - 1))
    )
    is_filled = as_of_week > week
    measures = forward_filled.filter(as_of_week.isin(snapshot_weeks)).select(
        as_of_week,
        *MART_KEY,
        "total_events",
        _weekly_average("total_events", "avg_weekly_events"),
        "peak_activity_week",
        _weekly_average("active_weeks", "consistency_score"),
        when(
            is_filled | (col("weeks") > 1),
            _previous_snapshot_week(as_of_week, snapshot_weeks),
        ).alias("previous_week"),
        when(is_filled, col("total_events"))
        .otherwise(col("total_before"))
        .alias("previous_total"),
    )
    previous_cols = {"as_of_week": "previous_week", "total_events": "previous_total"}
    return (
        with_activity_category(
            measures, by=["as_of_week"], also={"previous_category": previous_cols}
        )
        .withColumn(
            "previous_category",
            when(isnotnull("previous_week"), col("previous_category")),
        )
        .drop(*previous_cols.values())
    )


def _find_weeks_and_hot_keys(logs: DataFrame) -> tuple[list[int], list[int]]:
    """Find the distinct weeks and hot enrolment key hashes in one scan. The hashes only affect partition balance."""
    top_k = call_function("approx_top_k", xxhash64(*MART_KEY), lit(_MAX_HOT_KEYS))
    mask, row_count, top_keys = logs.agg(
        week_mask(col("num_week")), F.count("*"), top_k
    ).first()
    if not row_count:
        return [], []
    weeks = [week for week in range(LAST_WEEK + 1) if mask >> week & 1]
    return weeks, [
        key_hash
        for key_hash, count in top_keys
        if count > max(row_count / _MAX_HOT_KEYS, 2 * LAST_WEEK)
    ]


def _partition_by_enrolment(
    logs: DataFrame, hot_key_hashes: Sequence[int]
) -> DataFrame:
    """Repartition by enrolment, returning each row's week, ``s_all`` and the ``events`` it adds to the total.

    Most weeks have a single row, so pre-aggregating them would add a shuffle for no benefit. Only hot keys are
    pre-aggregated, to at most two rows per week: one for null counts and one with the max and sum of the rest.
    """
    counts = logs.select(*MART_KEY, "num_week", "s_all")
    # These narrow rows expand into wide snapshots, so Spark must not coalesce the small partitions.
    num_partitions = shuffle_partitions(logs.sparkSession)
    if not hot_key_hashes:
        return counts.repartition(num_partitions, *MART_KEY).withColumn(
            "events", col("s_all")
        )
    is_hot_key = xxhash64(*MART_KEY).isin(hot_key_hashes)
    regular_rows = counts.filter(~is_hot_key).withColumn("events", col("s_all"))
    pre_aggregated = (
        counts.filter(is_hot_key)
        .groupBy(*MART_KEY, "num_week", isnull("s_all"))
        .agg(F.max("s_all").alias("s_all"), F.sum("s_all").alias("events"))
    )
    return regular_rows.unionByName(
        pre_aggregated.select(*regular_rows.columns)
    ).repartition(num_partitions, *MART_KEY)


def _previous_snapshot_week(week: Column, snapshot_weeks: Sequence[int]) -> Column:
    current, previous = (
        lit(weeks).cast("array<int>")
        for weeks in (snapshot_weeks[1:], snapshot_weeks[:-1])
    )
    return map_from_arrays(current, previous)[week]


def _weekly_average(total_col: str, output_col: str) -> Column:
    return decimal_ratio(col(total_col), col("weeks"), MART[output_col].dataType).alias(
        output_col
    )


def count_column_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the added, changed and unchanged rows in ``after`` for each non-key mart column."""
    value_cols = [name for name in MART.names if name not in MART_KEY]
    old = col("old")
    joined = after.join(
        before.select(*MART_KEY, struct(*value_cols).alias("old")),
        list(MART_KEY),
        "left",
    )
    return joined.select(
        explode_records(
            {
                "column_name": name,
                "added_rows": count_if(old.isNull()),
                "changed_rows": count_if(
                    old.isNotNull() & ~old[name].eqNullSafe(col(name))
                ),
                "unchanged_rows": count_if(
                    old.isNotNull() & old[name].eqNullSafe(col(name))
                ),
            }
            for name in value_cols
        )
    )
