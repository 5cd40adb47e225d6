"""Streaming ingestion of CSV exports and the message feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termlens.ingest.records import file_records
from termlens.schemas import BAD_LINES, LOGS
from termlens.sources.csv_files import stream_lines
from termlens.streaming.firsts import foreach_deduplicated_batch
from termlens.streaming.job import MAX_FILES_PER_BATCH, StreamJob
from termlens.streaming.sinks import AppendSink


def line_quarantine_sink(spark: SparkSession, folder: str) -> AppendSink:
    """Return the sink for lines rejected by `ingest_csv`, with their file, line number and rejection reason."""
    return AppendSink(spark, f"{folder}/quarantine", BAD_LINES)


def ingest_csv(
    spark: SparkSession,
    landing_dir: str,
    folder: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> StreamJob:
    """Stream log exports into a typed table. Invalid lines are quarantined individually without failing the job."""
    sink = AppendSink(spark, f"{folder}/user_logs", LOGS)
    quarantine = line_quarantine_sink(spark, folder)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with file_records(lines, LOGS, col("file")) as records:
            quarantine.write(records.bad, batch_id)
            sink.write(records.good, batch_id)

    writer = stream_lines(spark, landing_dir, files_per_batch).writeStream.foreachBatch(
        process_batch
    )
    return StreamJob(spark, folder, writer, sink.read)


def store_feed(feed: DataFrame, folder: str) -> StreamJob:
    """Append each message to a table exactly once, dropping duplicates regardless of how late they arrive."""
    sink = AppendSink(feed.sparkSession, f"{folder}/log_feed", feed.schema)
    return StreamJob(
        feed.sparkSession,
        folder,
        foreach_deduplicated_batch(feed, sink.write),
        sink.read,
    )
