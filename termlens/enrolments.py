"""Aggregate the log into one summary per enrolment (a student and course pair).

In addition to ``userid`` and ``courseid``, a summary has these columns:

``latest``
    Week, department, semester, year and grade of the last row when sorted by those columns, nulls last.
the five counters
    The sum of each counter; null if all its values are null.
``logged_weeks``, ``active_weeks``, ``ever_active``
    The set of weeks with rows, the set of weeks with events, and whether any row has events.
``peak``
    ``num_week`` of the row with the most events, with ties broken by earliest week. Null is treated as the
    largest value for both the count and the week.
``level_rank``, ``funding_rank``
    The maximum education level and funding labels, as ranks in `LEVEL_LABELS` and `FUNDING_LABELS`.

Summaries are mergeable: applying `merge_summaries` to the summaries of any partitioning of the log gives the
summary of the full log, so nightly and streaming jobs can add new rows without rereading old ones. Spark prunes
any aggregates and log columns that a caller does not use.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)

from termlens import codebooks
from termlens.functions.labels import RankedLabels
from termlens.functions.ordering import nulls_last_sort_key
from termlens.functions.weeks import (
    FIRST_WEEK,
    is_calendar_week,
    week_mask,
    week_set,
    week_set_union,
)
from termlens.functions.windows import over
from termlens.operators.keys import any_null
from termlens.schemas import COUNTERS, ENROLMENT_KEY

# Enrolment-level attributes of a row, in tie-break order within a week.
PLACEMENT_COLUMNS = ("depart", "num_sem", "kurs", "namer_level")

LEVEL_LABELS = RankedLabels(codebooks.LEVELS, codebooks.UNDEFINED)
FUNDING_LABELS = RankedLabels(codebooks.FUNDING, codebooks.UNDEFINED)

_COUNT_UPPER_BOUND = 1 << 31
_WEEK_BITS = 6
_LAST_SLOT = (1 << _WEEK_BITS) - 1


def filter_valid_keys(logs: DataFrame) -> DataFrame:
    """Return rows with non-null student and course ids."""
    return logs.filter(~any_null(ENROLMENT_KEY))


def filter_missing_keys(logs: DataFrame) -> DataFrame:
    """Return rows with a null student or course id."""
    return logs.filter(any_null(ENROLMENT_KEY))


def filter_calendar_rows(logs: DataFrame) -> DataFrame:
    """Return rows with a complete enrolment key and a valid calendar week."""
    return filter_valid_keys(logs).filter(is_calendar_week(col("num_week")))


def has_events() -> Column:
    """Return whether a log row has a positive event count, or null if the count is null."""
    return col("s_all") > 0


def final_grade() -> Column:
    """Return a summary's latest grade code without validating it."""
    return col("latest.namer_level")


def valid_grade() -> Column:
    """Return a summary's grade if it is between 2 and 5, otherwise null."""
    return when(
        final_grade().between(codebooks.FAILING, codebooks.EXCELLENT), final_grade()
    )


def summarize(logs: DataFrame) -> DataFrame:
    """Compute one summary per enrolment in a single scan of the log. Rows are not deduplicated."""
    return merge_summaries(compute_partial_summaries(logs))


def compute_partial_summaries(logs: DataFrame, *extra_keys: str) -> DataFrame:
    """Pre-aggregate the log by enrolment, `PLACEMENT_COLUMNS`, invalid week and ``extra_keys``.

    This step processes every log row, so all its aggregates are numeric and run in Spark's code-generated
    hash aggregate with a map-side combine. Structs and sets are built from the much smaller output.
    Grouping by the placement columns reduces finding the latest row to taking the maximum week. The peak is
    packed into one bigint, with the event count in the high bits and the inverted week in the low bits.
    """
    week = col("num_week")
    is_valid_week = is_calendar_week(week)
    # Valid calendar weeks share one group. Null and each out-of-range week get their own group.
    week_group = when(is_valid_week, FIRST_WEEK).otherwise(week)
    inverted_week = when(is_valid_week, _LAST_SLOT - week).otherwise(0)
    grouped = filter_valid_keys(logs).groupBy(
        *ENROLMENT_KEY, *extra_keys, *PLACEMENT_COLUMNS, week_group.alias("week_group")
    )
    packed_aggregates = grouped.agg(
        F.max(week).alias("num_week"),
        *[F.sum(counter).alias(counter) for counter in COUNTERS],
        week_mask(week).alias("logged"),
        week_mask(week, has_events()).alias("active"),
        (count_if(has_events()) > 0).alias("ever_active"),
        F.max(
            shiftleft(coalesce("s_all", lit(_COUNT_UPPER_BOUND)), _WEEK_BITS)
            + inverted_week
        ).alias("peak"),
        F.max(LEVEL_LABELS.rank(col("leveled"))).alias("level_rank"),
        F.max(FUNDING_LABELS.rank(col("name_osno"))).alias("funding_rank"),
    )

    out_of_range_week = when(~is_valid_week, week)
    peak_week = when(
        is_valid_week, _LAST_SLOT - col("peak").bitwiseAND(_LAST_SLOT)
    ).otherwise(week)
    return packed_aggregates.select(
        *ENROLMENT_KEY,
        *extra_keys,
        nulls_last_sort_key("num_week", *PLACEMENT_COLUMNS).alias("latest"),
        *COUNTERS,
        week_set(col("logged"), out_of_range_week).alias("logged_weeks"),
        week_set(col("active"), when(col("ever_active"), out_of_range_week)).alias(
            "active_weeks"
        ),
        "ever_active",
        struct(
            (-shiftright("peak", _WEEK_BITS)).alias("negated_events"),
            peak_week.isNull().alias("num_week_is_null"),
            peak_week.cast("int").alias("num_week"),
        ).alias("peak"),
        "level_rank",
        "funding_rank",
    )


def merge_summaries(summaries: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial or complete summaries, grouping by enrolment and ``extra_keys``."""
    return summaries.groupBy(*ENROLMENT_KEY, *extra_keys).agg(
        *_build_merge_aggregates()
    )


def compute_cumulative_summaries(summaries: DataFrame, order_col: str) -> DataFrame:
    """Compute each enrolment's cumulative summary at each of its ``order_col`` values."""
    # Repartition by enrolment alone so the window does not need a second shuffle.
    merged = merge_summaries(summaries.repartition(*ENROLMENT_KEY), order_col)
    cumulative_window = Window.partitionBy(*ENROLMENT_KEY).orderBy(order_col)
    return merged.select(
        *ENROLMENT_KEY, order_col, *_build_merge_aggregates(cumulative_window)
    )


def _build_merge_aggregates(window: WindowSpec | None = None) -> list[Column]:
    return [
        over(F.max("latest"), window).alias("latest"),
        *[over(F.sum(counter), window).alias(counter) for counter in COUNTERS],
        week_set_union(col("logged_weeks"), window).alias("logged_weeks"),
        week_set_union(col("active_weeks"), window).alias("active_weeks"),
        over(bool_or("ever_active"), window).alias("ever_active"),
        over(F.min("peak"), window).alias("peak"),
        over(F.max("level_rank"), window).alias("level_rank"),
        over(F.max("funding_rank"), window).alias("funding_rank"),
    ]
