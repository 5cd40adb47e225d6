"""Queries that run the streaming jobs to completion over a folder of portal tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termlens.ingest.queries import restore_exports
from termlens.schemas import LOGS
from termlens.sources.csv_files import read_lines
from termlens.sources.scratch import make_scratch_folder
from termlens.sources.tables import read_departments, read_logs
from termlens.streaming import intake, live
from termlens.streaming.job import StreamJob
from termlens.streaming.replay import DEFAULT_NUM_BATCHES, files_per_batch, replay


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Ingest the log exports from a landing folder in micro-batches, quarantining malformed lines."""
    landing_dir = restore_exports(spark, data_dir, "log_csv_lines", LOGS)
    max_files_per_trigger = files_per_batch(read_lines(spark, landing_dir), batches)
    return intake.ingest_csv(
        spark, landing_dir, make_scratch_folder(spark, "stream"), max_files_per_trigger
    ).catch_up()


def stream_feed_append(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Append each incoming feed message exactly once."""
    return replay(spark, data_dir, "log_feed", intake.store_feed, batches)


def stream_weekly_activity(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Incrementally update the weekly activity report from the log stream."""
    return replay(spark, data_dir, "user_logs", live.weekly_activity, batches)


def stream_inactivity_alerts(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Monitor the log stream for students who have become inactive in a course."""
    return replay(spark, data_dir, "user_logs", live.inactivity_alerts, batches)


def stream_mart_totals(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Initialize the mart's activity measures from the log and incrementally update them from the feed."""
    return replay(
        spark,
        data_dir,
        "log_feed",
        partial(live.mart_totals, read_logs(spark, data_dir)),
        batches,
    )


def stream_department_hours(
    spark: SparkSession, data_dir: str, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Aggregate the feed by department and hour sent."""

    def make_job(feed: DataFrame, folder: str) -> StreamJob:
        return live.department_hours(feed, read_departments(spark, data_dir), folder)

    return replay(spark, data_dir, "log_feed", make_job, batches)
