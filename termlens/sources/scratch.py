"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from termlens.sources.filesystem import make_temporary_folder, remove_temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# For a series of materialized steps: delete each step's shuffle files when it finishes instead of waiting for GC.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not shared_folder and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(shared_folder or tempfile.mkdtemp(prefix="termlens-"))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return make_temporary_folder(spark, _get_application_folder(spark), prefix)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation in a plan that reads them several times."""
    _get_application_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table, optionally partitioned by ``partition_by``.

    This costs more than `checkpointed`, but gives the optimizer accurate size statistics. It can then broadcast
    a small join side, and size estimates do not compound across the steps of an iterative job.
    """
    return _materialize_to_parquet(
        rows, make_scratch_folder(rows.sparkSession, "table"), partition_by
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like `stored`, but clean up on exit so long-running jobs do not accumulate tables."""
    folder = make_scratch_folder(rows.sparkSession, "staged")
    try:
        yield _materialize_to_parquet(rows, folder)
    finally:
        remove_temporary_folder(rows.sparkSession, folder)


def _materialize_to_parquet(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.mode("append").parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so Spark can recompute lost partitions."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
