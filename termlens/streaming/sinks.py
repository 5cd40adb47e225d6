"""Parquet sinks with exactly-once semantics for ``foreachBatch``.

Spark replays the last batch after a restart. To make writes idempotent, each batch is stored as a numbered version
that depends only on earlier versions, and a version written twice is read only once. Versions are grouped into
subdirectories (shelves) of 100, so finding the previous batch takes a bounded listing regardless of the stream's age.
"""

import json
import posixpath
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from termlens.operators.keys import deduplicate_by_key
from termlens.sources.filesystem import list_names, read_text, write_text
from termlens.sources.scratch import persisted
from termlens.sources.versions import VersionStore

# Batch id reserved for the initial state; Spark's batch ids start at 0.
INITIAL_STATE_BATCH_ID = -1

SHELF_SIZE = 100

_LAYOUT_FILE = "_layout.json"


class _Sink:
    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def is_empty(self) -> bool:
        """Return True if no version has been committed yet."""
        return self._latest() is None

    def _shelf(self, batch_id: int) -> VersionStore:
        return VersionStore(
            self._spark,
            f"{self._folder}/{(batch_id - INITIAL_STATE_BATCH_ID) // SHELF_SIZE:08d}",
        )

    def _newest_first(self) -> Iterator[str]:
        for subdir in reversed(list_names(self._spark, self._folder)):
            yield from reversed(
                VersionStore(self._spark, f"{self._folder}/{subdir}")
                .committed()
                .values()
            )

    def _latest(self, before: int | None = None) -> str | None:
        """Return the path of the latest version, or of batch ``before - 1`` if ``before`` is given."""
        if before is None:
            return next(self._newest_first(), None)
        version_path = (
            self._shelf(before - 1).committed().get(before - 1 - INITIAL_STATE_BATCH_ID)
        )
        if version_path is None and before > 0:
            raise RuntimeError(
                f"{self._folder} lacks batch {before - 1}, on which batch {before} builds"
            )
        return version_path

    def _load(self, paths: Iterable[str | None]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*filter(None, paths))

    def _store(self, batch_id: int, write_fn: Callable[[str], None]) -> None:
        version_store = self._shelf(batch_id)
        staging_path = version_store.draft(batch_id - INITIAL_STATE_BATCH_ID)
        write_fn(staging_path)
        version_store.commit(staging_path)


class AppendSink(_Sink):
    """Sink for an append-only table."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of one batch."""
        self._store(batch_id, df.select(*self._schema.names).write.parquet)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._load(self._newest_first())


class ReplaceSink(_Sink):
    """Sink for a small table that is fully rewritten by every batch."""

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a full snapshot of the table as of the given batch."""
        self._store(batch_id, df.select(*self._schema.names).write.parquet)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot, or the snapshot preceding batch ``before`` if given."""
        return self._load([self._latest(before)])


class UpsertSink(_Sink):
    """Sink for a large table, hash-bucketed by key so that a batch reads and writes only the affected buckets.

    A batch appends its changed rows to their buckets as new parts, and readers keep the latest row per key
    (merge-on-read). An affected bucket that has reached ``max_parts`` is compacted instead. Every batch must be
    written, and its version includes a manifest of the current parts of all buckets. ``buckets`` applies only to a
    new table and defaults to one per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int | None = None,
        max_parts: int = 20,
    ):
        super().__init__(spark, folder, StructType([*schema]).add("batch_id", "long"))
        self._keys = list(keys)
        self._buckets = buckets or spark.sparkContext.defaultParallelism
        self._max_parts = max_parts

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert one row per key in ``changes``."""
        buckets, parts_by_bucket = self._layout(batch_id)

        def write_parts(staging_path: str) -> None:
            df = cached_changes.withColumn(
                "batch_id", lit(batch_id).cast("long")
            ).select(*self._schema.names)
            buckets_to_compact = [
                bucket
                for bucket in parts_by_bucket
                if len(parts_by_bucket[bucket]) >= self._max_parts
            ]
            if buckets_to_compact := buckets_to_compact and self._touched(
                cached_changes, buckets
            ).intersection(buckets_to_compact):
                df = self._newest(
                    df.unionByName(
                        self._load_parts(map(parts_by_bucket.pop, buckets_to_compact))
                    )
                )
            bucketed_df = df.withColumn("bucket", self._bucket(buckets)).hint(
                "rebalance", "bucket"
            )
            bucketed_df.write.partitionBy("bucket").parquet(staging_path)
            for name in list_names(self._spark, staging_path):
                if name.startswith("bucket="):
                    parts_by_bucket.setdefault(name, []).append(
                        posixpath.relpath(f"{staging_path}/{name}", self._folder)
                    )
            write_text(
                self._spark,
                f"{staging_path}/{_LAYOUT_FILE}",
                json.dumps([buckets, parts_by_bucket]),
            )

        with persisted(changes) as cached_changes:
            self._store(batch_id, write_parts)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        _, parts_by_bucket = self._layout()
        return self._newest(self._load_parts(parts_by_bucket.values())).drop("batch_id")

    def look_up(self, keys: DataFrame, before: int) -> DataFrame:
        """Return the latest row prior to batch ``before`` for each key in ``keys``, using null-safe key matching."""
        buckets, parts_by_bucket = self._layout(before)
        stored_df = self._load_parts(
            parts_by_bucket.get(bucket, []) for bucket in self._touched(keys, buckets)
        )
        join_key = struct(*self._keys).alias("_key")
        matched_df = stored_df.select("*", join_key).join(
            keys.select(join_key).distinct(), "_key", "left_semi"
        )
        # The join already partitioned the rows by ``_key``; ranking by the individual key columns would add a shuffle.
        return self._newest(matched_df, ["_key"]).drop("_key", "batch_id")

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self._keys), lit(buckets))

    def _touched(self, df: DataFrame, buckets: int) -> set[str]:
        return {
            f"bucket={bucket}"
            for (bucket,) in df.select(self._bucket(buckets)).distinct().collect()
        }

    def _layout(self, before: int | None = None) -> tuple[int, dict[str, list[str]]]:
        version_path = self._latest(before)
        return (
            json.loads(read_text(self._spark, f"{version_path}/{_LAYOUT_FILE}"))
            if version_path
            else (self._buckets, {})
        )

    def _load_parts(self, parts_by_bucket: Iterable[Sequence[str]]) -> DataFrame:
        return self._load(
            f"{self._folder}/{part}" for parts in parts_by_bucket for part in parts
        )

    def _newest(self, df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
        return deduplicate_by_key(df, keys or self._keys, [desc("batch_id")])
