"""Streaming jobs that incrementally update stored results. Per-batch I/O scales with the batch, not the history."""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide, when

from termlens import directory, enrolments
from termlens.functions import weeks
from termlens.functions.numeric import sum_or_zero
from termlens.functions.timestamps import hour_start
from termlens.mart.contents import TOTALS, enrolment_fields, overflowing_averages
from termlens.schemas import ENROLMENT_KEY, FEED, MART, MART_KEY, MART_OVERFLOW
from termlens.sources.digests import source_digest
from termlens.sources.filesystem import list_names, touch
from termlens.sources.scratch import persisted
from termlens.streaming.firsts import deduplicate_stream, foreach_deduplicated_batch
from termlens.streaming.job import StreamJob, estimate_state_partitions
from termlens.streaming.sinks import (
    INITIAL_STATE_BATCH_ID,
    AppendSink,
    ReplaceSink,
    UpsertSink,
)

_LIVE_MART_FIELDS = {
    *MART_KEY,
    *TOTALS,
    "avg_weekly_events",
    "peak_activity_week",
    "consistency_score",
}

logger = logging.getLogger(__name__)


class LogChangedError(RuntimeError):
    """Raised when the input log files differ from those used to build the stream's stored state."""


def weekly_activity(logs: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains weekly row counts, event totals and exact active student counts.

    Distinct counts are not additive, so active students are deduplicated by week and student across the stream.
    Each batch can then add its counts and sums to the stored report.
    """
    row_metrics = logs.select(
        "num_week",
        lit(1).alias("log_rows"),
        col("s_all").alias("events"),
        isnotnull("s_all").cast("int").alias("counted_rows"),
    )
    active_logs = logs.filter(isnotnull("userid") & enrolments.has_events())
    active_students = deduplicate_stream(active_logs, "num_week", "userid").select(
        "num_week", lit(1).alias("active_students")
    )
    increments = row_metrics.unionByName(active_students, allowMissingColumns=True)

    def aggregate_by_week(df: DataFrame) -> DataFrame:
        count_exprs = [
            sum_or_zero(name).alias(name)
            for name in ("log_rows", "counted_rows", "active_students")
        ]
        totals = df.groupBy("num_week").agg(
            F.sum("events").alias("events"), *count_exprs
        )
        return totals.withColumn("avg_events", try_divide("events", "counted_rows"))

    sink = ReplaceSink(
        logs.sparkSession,
        f"{folder}/weekly_activity",
        aggregate_by_week(increments).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.write(
            aggregate_by_week(
                batch_df.unionByName(sink.read(before=batch_id).drop("avg_events"))
            ),
            batch_id,
        )

    def read_report() -> DataFrame:
        return sink.read().select(
            "num_week", "log_rows", "events", "avg_events", "active_students"
        )

    return StreamJob(
        logs.sparkSession,
        folder,
        increments.writeStream.outputMode("update").foreachBatch(process_batch),
        read_report,
    )


def department_hours(feed: DataFrame, departments: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains message and event counts by department and hour sent."""
    keys = ["hour_start", "depart"]

    def aggregate_counts(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*keys).agg(
            *[sum_or_zero(name).alias(name) for name in ("messages", "events")]
        )
        enriched_df = totals.join(
            directory.get_min_names(departments), "depart", "left"
        )
        return enriched_df.select(*keys, "name", "messages", "events")

    def compute_increments(messages: DataFrame) -> DataFrame:
        counts = messages.select(hour_start(col("sent_at")), "depart", lit(1), "s_all")
        return counts.toDF(*keys, "messages", "events")

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        with persisted(compute_increments(messages)) as increments:
            sink.write(
                aggregate_counts(
                    increments.unionByName(
                        sink.look_up(increments, before=batch_id).drop("name")
                    )
                ),
                batch_id,
            )

    sink = UpsertSink(
        feed.sparkSession,
        f"{folder}/department_hours",
        aggregate_counts(compute_increments(feed)).schema,
        keys,
    )
    writer = foreach_deduplicated_batch(
        feed.select("message_id", "sent_at", "depart", "s_all"), process_batch
    )
    return StreamJob(feed.sparkSession, folder, writer, sink.read)


def inactivity_alerts(
    logs: DataFrame, folder: str, min_idle_weeks: int = 3
) -> StreamJob:
    """Build a job that flags enrolments with at least ``min_idle_weeks`` logged weeks since their last active week.

    The aggregation state is three numbers per enrolment. Each batch upserts the current alert status of the
    affected enrolments, so a single write opens, updates and closes alerts.
    """
    week = col("num_week")
    last_active_week = F.max(when(enrolments.has_events(), week))
    idle_weeks = weeks.count_weeks_after(
        weeks.week_mask(week), coalesce(last_active_week, lit(0))
    )
    alert_status = (
        enrolments.filter_calendar_rows(logs)
        .groupBy(*ENROLMENT_KEY)
        .agg(
            last_active_week.alias("last_active_week"),
            F.max(week).alias("last_week"),
            idle_weeks.alias("idle_weeks"),
        )
        .withColumn("is_open", col("idle_weeks") >= min_idle_weeks)
    )
    sink = UpsertSink(
        logs.sparkSession,
        f"{folder}/inactivity_alerts",
        alert_status.schema,
        ENROLMENT_KEY,
    )
    writer = alert_status.writeStream.outputMode("update").foreachBatch(sink.write)
    return StreamJob(
        logs.sparkSession,
        folder,
        writer,
        lambda: sink.read().filter("is_open").drop("is_open"),
    )


def row_quarantine_sink(spark: SparkSession, folder: str) -> AppendSink:
    """Return the sink where `enrolment_summaries` quarantines rows missing a student or course.

    Rows that come from the log have no message id.
    """
    return AppendSink(spark, f"{folder}/quarantine", FEED)


def enrolment_summaries(
    logs: DataFrame,
    feed: DataFrame,
    folder: str,
    on_change: Callable[[DataFrame, int], None] | None = None,
) -> StreamJob:
    """Build a job that initializes enrolment summaries from ``logs`` and updates them from the streaming ``feed``.

    The log is summarized once, when the folder is new, and never read again. `LogChangedError` is raised if its
    files have changed since. Each batch merges its partial summaries with the stored summaries of the affected
    enrolments and passes the result to ``on_change``.
    """
    spark = logs.sparkSession
    initial_summaries = enrolments.summarize(logs)
    buckets = estimate_state_partitions(logs)
    summary_sink = UpsertSink(
        spark,
        f"{folder}/enrolment_summaries",
        initial_summaries.schema,
        ENROLMENT_KEY,
        buckets,
    )
    quarantine_sink = row_quarantine_sink(spark, folder)

    def write_batch(
        changes: DataFrame, missing_keys_df: DataFrame, batch_id: int
    ) -> None:
        quarantine_sink.write(missing_keys_df, batch_id)
        with persisted(changes):
            if on_change:
                on_change(changes, batch_id)
            summary_sink.write(changes, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df) as messages:
            partial_summaries = enrolments.compute_partial_summaries(
                messages
            ).unionByName(summary_sink.look_up(messages, before=batch_id))
            write_batch(
                enrolments.merge_summaries(partial_summaries),
                enrolments.filter_missing_keys(messages),
                batch_id,
            )

    _require_same_log(logs, f"{folder}/log_version")
    if summary_sink.is_empty():
        write_batch(
            initial_summaries,
            enrolments.filter_missing_keys(logs).to(FEED),
            INITIAL_STATE_BATCH_ID,
        )
    return StreamJob(
        spark,
        folder,
        foreach_deduplicated_batch(feed, process_batch),
        summary_sink.read,
    )


def _require_same_log(logs: DataFrame, folder: str) -> None:
    spark = logs.sparkSession
    digest = source_digest(logs)
    stored_digests = list_names(spark, folder)
    if not stored_digests:
        touch(spark, f"{folder}/{digest}")
    elif stored_digests != [digest]:
        raise LogChangedError(
            f"the log is no longer the one recorded in {folder}; start the stream in a new folder"
        )


def overflow_sink(spark: SparkSession, folder: str) -> AppendSink:
    """Return the sink for weekly averages that `mart_totals` nulls on overflow, with their enrolment, total and weeks."""
    return AppendSink(spark, f"{folder}/overflow", MART_OVERFLOW)


def mart_totals(logs: DataFrame, feed: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains the mart's activity measures using `enrolment_summaries`."""

    def record_overflows(changes: DataFrame, batch_id: int) -> None:
        overflow_df = overflowing_averages(changes)
        if count := overflow_df.count():
            overflow_sink(logs.sparkSession, folder).write(overflow_df, batch_id)
            logger.warning(
                "%d weekly averages overflow the mart; %s/overflow holds them",
                count,
                folder,
            )

    job = enrolment_summaries(logs, feed, folder, record_overflows)
    output_columns = [name for name in MART.names if name in _LIVE_MART_FIELDS]
    return replace(
        job, read=lambda: enrolment_fields(job.read()).select(*output_columns)
    )
