"""Exact ntiles and running totals over groups too large for one task.

A window function sorts each window partition in a single task. These operators use a distributed sort instead,
process the sorted rows in small chunks, and add the offset of the preceding chunks. Spark picks range boundaries by
sampling, so the sorted rows are checkpointed: every later read, and every retry after a lost executor, sees the same
boundaries.

The sort key must be unique. Rows with equal keys go to the same task, so a frequent value has to be pre-aggregated
into one row or followed by a tie-breaker.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    get,
    lit,
    log1p,
    map_from_arrays,
    monotonically_increasing_id,
    shiftright,
    signum,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from termlens.sources.scratch import checkpointed

# Running totals are computed within chunks of at most 2**14 rows.
_STRETCH_BITS = 14

# Buckets are log-scaled, so fewer than 6,000 cover the whole bigint range. The null bucket sorts after them.
_BUCKETS_PER_LOG_UNIT = 64
_NULL_BUCKET = 1 << 20

# Ranks below this threshold are fetched with a top-k query, which avoids a distributed sort.
_TOP_ROWS = 10_000


def _sort_with_sequence_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort, then add the partition ID ``_range`` and an increasing ``_serial``, consecutive within a partition."""
    sort_exprs = [asc_nulls_last(column) for column in order_by]
    return checkpointed(
        df.repartitionByRange(*sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )


def with_tiles(
    df: DataFrame,
    order_by: Sequence[str],
    num_tiles: int,
    output_col: str,
    by: Sequence[str] = (),
    extra_outputs: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Add ``output_col`` with each row's ``ntile``, from 1 to ``num_tiles``, within its ``by`` group.

    The sort is ascending with nulls last and must start with an integer column; earlier tiles take the remainder. A
    histogram of that column, with a bounded number of buckets, identifies the buckets that contain tile boundaries.
    Only the keys in those buckets are sorted to find the exact boundaries, and tiles are assigned without shuffling
    the rows. The number of groups must be small, and group keys must not be null.

    ``extra_outputs`` names additional columns to compute from the same boundaries. Each maps some of the ``by`` and
    ``order_by`` columns to substitutes of the same type, and gets the tile in which the substituted values fall, or
    1 if there is no such group.
    """
    outputs = {output_col: {}, **(extra_outputs or {})}
    df = checkpointed(df)
    leading_col = col(order_by[0]).cast("double")
    bucket = floor(
        signum(leading_col) * log1p(F.abs(leading_col)) * _BUCKETS_PER_LOG_UNIT
    )
    keys = df.select(
        struct(*by, coalesce(bucket, lit(_NULL_BUCKET))).alias("_cell"), *order_by
    )
    cells, ranks = _find_boundary_cells(
        sorted(keys.groupBy("_cell").count().collect()), num_tiles
    )
    if not cells:
        return df.withColumns(dict.fromkeys(outputs, lit(1)))

    cell_literals = [
        _struct_literal(cell, keys.schema["_cell"].dataType) for cell in cells
    ]
    group_type, key_type = (df.select(*columns).schema for columns in (by, order_by))
    boundaries = defaultdict(list)
    for cell, *key in _get_rows_at_ranks(
        keys.filter(col("_cell").isin(cell_literals)), ranks
    ):
        boundaries[cell[:-1]].append(_struct_literal(key, key_type))
    groups = array(*[_struct_literal(group, group_type) for group in boundaries])
    boundaries_by_group = map_from_arrays(
        groups, array(*map(array, boundaries.values()))
    )

    def assign_tile(overrides: Mapping[str, str]) -> Column:
        group = struct(
            *[col(overrides.get(column, column)).alias(column) for column in by]
        )
        key = {column: col(overrides.get(column, column)) for column in order_by}
        lower_bounds = [
            get(boundaries_by_group[group], index) for index in range(num_tiles - 1)
        ]
        return sum(
            (
                (bound.isNotNull() & _is_at_or_after(key, bound)).cast("int")
                for bound in lower_bounds
            ),
            lit(1),
        )

    return df.withColumns(
        {name: assign_tile(overrides) for name, overrides in outputs.items()}
    )


def _struct_literal(values: Sequence, struct_type: StructType) -> Column:
    return struct(*map(lit, values)).cast(struct_type)


def _find_boundary_cells(
    histogram: Sequence[tuple[Row, int]], num_tiles: int
) -> tuple[list[Row], list[int]]:
    """Return the (group, bucket) cells that contain tile boundaries, and each boundary's rank among their rows."""
    cells, ranks, selected_count = [], [], 0
    for _, entries in groupby(histogram, lambda entry: entry[0][:-1]):
        group_cells, counts = zip(*entries)
        tile_size, remainder = divmod(sum(counts), num_tiles)
        starts = [
            tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
        ]
        for cell, count, offset in zip(
            group_cells, counts, accumulate(counts, initial=0)
        ):
            if cell_ranks := [
                selected_count + start - offset
                for start in starts
                if offset <= start < offset + count
            ]:
                cells.append(cell)
                ranks += cell_ranks
                selected_count += count
    return cells, ranks


def _get_rows_at_ranks(df: DataFrame, ranks: Sequence[int]) -> list[Row]:
    """Return the rows at the given zero-based ranks when sorted by all columns. ``ranks`` must be ascending."""
    if ranks[-1] < _TOP_ROWS:
        first_rows = df.orderBy(*map(asc_nulls_last, df.columns)).take(ranks[-1] + 1)
        return [first_rows[rank] for rank in ranks]
    sorted_df = _sort_with_sequence_ids(df, df.columns)
    partition_stats = sorted(
        sorted_df.groupBy("_range")
        .agg(F.min("_serial"), F.count("*"))
        .drop("_range")
        .collect()
    )
    offsets = accumulate((count for _, count in partition_stats), initial=0)
    sequence_ids = [
        first_id + rank - offset
        for (first_id, count), offset in zip(partition_stats, offsets)
        for rank in ranks
        if offset <= rank < offset + count
    ]
    return (
        sorted_df.filter(col("_serial").isin(sequence_ids))
        .select(*df.columns)
        .collect()
    )


def _is_at_or_after(key: dict[str, Column], boundary: Column) -> Column:
    """Check whether ``key`` sorts at or after ``boundary``, matching fields by name, with nulls last."""
    result = lit(True)
    for name, column in reversed(key.items()):
        is_after = coalesce(column > boundary[name], column.isNull())
        result = when(column.eqNullSafe(boundary[name]), result).otherwise(is_after)
    return result


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """For each weight column ``w``, add ``w_before`` (sum of the group's preceding rows) and ``w_total`` (group sum).

    Weights must not be null. Null is a regular grouping value in ``by``; if ``by`` is empty, all rows form one group.
    """
    chunked_df = _sort_with_sequence_ids(df, [*by, *order_by]).withColumns(
        {
            "_group": struct(*by) if by else lit(0),
            "_stretch": shiftright("_serial", _STRETCH_BITS),
        }
    )
    group_window = Window.partitionBy("_group")
    offsets = (
        chunked_df.groupBy("_group", "_stretch")
        .agg(*[F.sum(name).alias(name) for name in weights])
        .select(
            "_group",
            "_stretch",
            *[
                _sum_before(name, group_window.orderBy("_stretch")).alias(
                    f"_{name}_offset"
                )
                for name in weights
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in weights
            ],
        )
    )
    chunk_window = Window.partitionBy("_group", "_stretch").orderBy("_serial")
    return chunked_df.join(offsets, ["_group", "_stretch"]).select(
        *df.columns,
        *[
            (col(f"_{name}_offset") + _sum_before(name, chunk_window)).alias(
                f"{name}_before"
            )
            for name in weights
        ],
        *[f"{name}_total" for name in weights],
    )


def _sum_before(weight: str, window: WindowSpec) -> Column:
    return F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(weight)
