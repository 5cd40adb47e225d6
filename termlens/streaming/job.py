"""Helpers for starting streaming queries and reading their output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from termlens.session import session_settings, shuffle_partitions

# Limits the size of a micro-batch, and therefore of its largest task, regardless of the backlog.
MAX_FILES_PER_BATCH = 1000

# State grows unbounded without a watermark, so keep it off-heap in RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def estimate_state_partitions(df: DataFrame) -> int:
    """Estimate the number of state store partitions for a stream roughly the size of ``df``.

    Each partition writes files in every micro-batch, so small inputs get at most one partition per core.
    """
    spark = df.sparkSession
    return min(
        max(df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism),
        shuffle_partitions(spark),
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint and output in ``folder``; ``read`` returns the current output.

    Restarting the same job with the same folder resumes from the checkpoint.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(
        self, interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If omitted, process the available input and stop.

        ``state_partitions`` applies only on the first start, and defaults to the session's shuffle partitions.
        """
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.writer.trigger(processingTime=interval)
            if interval
            else self.writer.trigger(availableNow=True)
        )
        # A query copies the session's settings at startup, so a temporary override is enough.
        with session_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.folder}/progress")

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available input and return the output."""
        self.start(state_partitions=state_partitions).awaitTermination()
        return self.read()
