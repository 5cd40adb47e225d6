"""Sampling, column profiling and ad hoc SQL for arbitrary tables."""

from collections.abc import Mapping
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    nanvl,
    substring_index,
    xxhash64,
)

from termlens.operators.reshape import explode_records


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows of a Parquet table without replacement, or all rows if it has fewer.

    Selects the rows with the lowest hash of the seed, relative file path, file size and row index. Duplicate rows
    are therefore sampled independently, and the result depends neither on the table's location nor, unlike
    ``rand``, on how Spark splits the files. Only files that contain a sampled row are read in full.
    """
    files = [file.split("/") for file in df.inputFiles()]
    depth = max(map(len, files), default=1) - len(
        commonprefix([segments[:-1] for segments in files])
    )
    path = col("_metadata.file_path")
    row_hash = xxhash64(
        lit(seed),
        substring_index(path, "/", -depth),
        "_metadata.file_size",
        "_metadata.row_index",
    )
    lowest_hashes = (
        df.select(row_hash.alias("lot"), path.alias("path")).orderBy("lot").limit(size)
    )
    max_hash, sampled_files = lowest_hashes.agg(
        F.max("lot"), collect_set("path")
    ).first()
    return (
        df.filter(path.isin(sampled_files) & (row_hash <= max_hash))
        .orderBy(row_hash, path)
        .limit(size)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and its count of non-null, non-NaN values."""
    return df.select(
        explode_records(
            {
                "ordinal": ordinal,
                "column_name": name.lower(),
                "data_type": dtype,
                "row_count": count("*"),
                "non_null": count(
                    nanvl(name, lit(None)) if dtype in ("float", "double") else name
                ),
            }
            for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
        )
    )


def run_sql(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register ``tables`` as temporary views by name and run a Spark SQL statement."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
