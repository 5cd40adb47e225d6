"""Streaming deduplication that handles arbitrarily late duplicates.

A key is new if its earliest and latest batch timestamps are equal. Unlike ``dropDuplicates``, this aggregation
combines duplicates map-side before the shuffle, so no single task receives every row of a hot key.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, current_timestamp, isnull
from pyspark.sql.streaming import DataStreamWriter

from termlens.operators.keys import deduplicate_by_key
from termlens.sources.scratch import persisted


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Emit each key once, with ``is_first`` set, in the micro-batch where it first appears. Requires update mode."""
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_first"))
        .filter("is_first")
    )


def foreach_deduplicated_batch(
    feed: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each deduplicated micro-batch and its batch ID.

    Only the first delivery of each message is passed on. The state store tracks message IDs, not payloads.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as cached:
            # Materialize the cache first: both join sides start concurrently and would otherwise each scan the batch.
            cached.count()
            messages = deduplicate_by_key(
                cached.filter(isnull("is_first")), ["message_id"], [asc("sent_at")]
            )
            handler(
                messages.join(
                    cached.filter("is_first"), "message_id", "left_semi"
                ).drop("is_first"),
                batch_id,
            )

    feed_with_new_ids = feed.unionByName(
        deduplicate_stream(feed, "message_id"), allowMissingColumns=True
    )
    return feed_with_new_ids.writeStream.outputMode("update").foreachBatch(
        process_batch
    )
