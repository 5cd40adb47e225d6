"""Compute overlaps between sets represented as distinct (``set_id``, ``member``) rows.

Sets are paired only through shared members, never by a cross join, and the cost is linear in the size of
a set. A *hub*, a member of very many sets, causes skew and is handled separately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from termlens.operators.joins import join_lookup
from termlens.session import shuffle_partitions
from termlens.sources.scratch import checkpointed

# A member of more sets than this is a hub.
HUB_DEGREE_THRESHOLD = 256


def compute_set_overlaps(
    memberships: DataFrame, hub_sets: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Return each intersecting pair ``set_a`` < ``set_b`` with its ``shared`` member count and ``jaccard`` index.

    ``memberships`` is read several times and should be checkpointed.
    """
    non_hub_df, hub_df = _split_off_hubs(memberships, hub_sets)
    overlaps = _with_set_sizes(
        _count_shared_members(non_hub_df, hub_df, hub_sets),
        _compute_set_sizes(memberships, "size"),
    )
    return overlaps.select(
        "set_a", "set_b", "shared", _jaccard(col("shared")).alias("jaccard")
    )


def find_similarity_edges(
    memberships: DataFrame, threshold: float, hub_sets: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Return edges (``set_a``, ``set_b``) with the same connected components as all pairs with Jaccard >= ``threshold``.

    The threshold must be positive. Candidate pairs are generated only from non-hub members, and their shared hubs
    are looked up where they could change the result. `_find_hub_edges` handles sets connected by hubs alone.
    ``memberships`` should be checkpointed.
    """
    non_hub_df, hub_df = _split_off_hubs(memberships, hub_sets)
    sizes = _compute_set_sizes(memberships, "size")
    pairs = _count_shared_members(non_hub_df, None, hub_sets)
    is_similar = _jaccard(col("shared")) >= threshold
    if hub_df is None:
        return _with_set_sizes(pairs, sizes).filter(is_similar).select("set_a", "set_b")

    sizes = checkpointed(
        sizes.join(_compute_set_sizes(hub_df, "hubs"), "set_id", "left").fillna(
            {"hubs": 0}
        )
    )
    candidates = checkpointed(_with_set_sizes(pairs, sizes))
    recounted = (
        candidates.filter(
            ~is_similar
            & (_jaccard(col("shared") + least("hubs_a", "hubs_b")) >= threshold)
        )
        .join(hub_df.withColumnRenamed("set_id", "set_a"), "set_a")
        .join(hub_df.withColumnRenamed("set_id", "set_b"), ["set_b", "member"])
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg((F.max("shared") + count("*")).alias("shared"))
    )
    edges = (
        candidates.select(*recounted.columns)
        .unionByName(recounted)
        .filter(is_similar)
        .select("set_a", "set_b")
    )
    hub_heavy_sets = sizes.filter(col("hubs") / col("size") >= threshold)
    return edges.unionByName(
        _find_hub_edges(hub_df, hub_heavy_sets, threshold, hub_sets)
    )


def _find_hub_edges(
    hub_df: DataFrame, sizes: DataFrame, threshold: float, hub_sets: int
) -> DataFrame:
    """Return edges connecting the sets in ``sizes`` whose shared hubs alone reach the threshold.

    Sets are grouped by a hash of their hubs (``family``), and the smallest set represents each group. If hubs link
    a set to any set in a group, they also link it to that group's representative, and link the two representatives.
    So only representatives are paired, and every other set is tested once, against its group's best neighbour:
    the one that allows the largest set size while still meeting the threshold.
    """
    signature = struct(
        *[bit_xor(xxhash64(lit(seed), "member")) for seed in range(2)]
    ).alias("family")
    set_signatures = checkpointed(
        hub_df.groupBy("set_id").agg(signature).join(sizes, "set_id")
    )
    smallest = set_signatures.groupBy("family").agg(
        F.min(struct("size", "set_id", "hubs")).alias("leader")
    )
    representatives = checkpointed(smallest.select("family", "leader.*"))

    representative_hubs = checkpointed(
        hub_df.join(representatives, "set_id", "left_semi")
    )
    overlaps = _count_shared_members(
        *_split_off_hubs(representative_hubs, hub_sets), hub_sets
    )
    is_similar = _jaccard(col("shared")) >= threshold
    edges = checkpointed(
        _with_set_sizes(overlaps, representatives.drop("hubs")).filter(is_similar)
    )

    neighbour_cols = ["family", "set_b", "shared", "size_b"]
    neighbours = (
        representatives.select("family", "set_id", "hubs", "size")
        .union(edges.select("family_a", "set_a", "shared", "size_b"))
        .union(edges.select("family_b", "set_b", "shared", "size_a"))
        .toDF(*neighbour_cols)
    )
    max_set_size = col("shared") * (1 + 1 / threshold) - col("size_b")
    best = neighbours.groupBy("family").agg(
        max_by(struct(*neighbour_cols[1:]), max_set_size).alias("best")
    )
    group_edges = set_signatures.withColumnsRenamed(
        {"set_id": "set_a", "size": "size_a"}
    )
    group_edges = join_lookup(
        group_edges, best.select("family", "best.*"), ["family"]
    ).filter(is_similar)
    return edges.select("set_a", "set_b").unionByName(
        group_edges.select("set_a", "set_b")
    )


def _split_off_hubs(
    memberships: DataFrame, hub_sets: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split memberships into non-hub and hub rows. The latter is None if there are no hubs."""
    hubs = checkpointed(
        memberships.groupBy("member").count().filter(col("count") > hub_sets)
    )
    if hubs.isEmpty():
        return memberships, None
    return memberships.join(hubs, "member", "left_anti"), checkpointed(
        memberships.join(hubs, "member", "left_semi")
    )


def _count_shared_members(
    non_hub_df: DataFrame, hub_df: DataFrame | None, hub_sets: int
) -> DataFrame:
    """Count shared members from tiles: two short arrays of sets that add ``weight`` to each pair in their product."""
    tiles = _build_non_hub_tiles(non_hub_df)
    if hub_df is not None:
        tiles = tiles.unionByName(_build_hub_tiles(hub_df, hub_sets))
    return (
        tiles.select(explode("sets_a").alias("set_a"), "sets_b", "weight")
        .select("set_a", explode("sets_b").alias("set_b"), "weight")
        .filter(col("set_a") < col("set_b"))
        .groupBy("set_a", "set_b")
        .agg(F.sum("weight").alias("shared"))
    )


def _build_non_hub_tiles(memberships: DataFrame) -> DataFrame:
    """Build one tile per group of members that belong to the same sets."""
    return (
        memberships.groupBy("member")
        .agg(sort_array(collect_list("set_id")).alias("sets_a"))
        .filter(size("sets_a") > 1)
        .groupBy("sets_a")
        .agg(count("*").alias("weight"))
        .withColumn("sets_b", col("sets_a"))
    )


def _build_hub_tiles(memberships: DataFrame, bucket_size: int) -> DataFrame:
    """Hash each hub's sets into buckets of about ``bucket_size`` and spread one tile per bucket pair across tasks."""
    bucket_counts = memberships.groupBy("member").agg(
        ceil(count("*") / bucket_size).alias("strips")
    )
    replicated = (
        join_lookup(memberships, bucket_counts, ["member"])
        .groupBy(
            "member", "strips", pmod(xxhash64("set_id"), col("strips")).alias("strip")
        )
        .agg(collect_list("set_id").alias("sets"))
        .select(
            "member",
            "strip",
            explode(sequence(lit(0), col("strips") - 1)).alias("partner"),
            "sets",
        )
    )
    # Tiles are small until they are exploded, so fix the partition count to keep AQE from coalescing partitions.
    tile_key = ["member", "strip_a", "strip_b"]
    num_partitions = shuffle_partitions(memberships.sparkSession)
    left = replicated.toDF("member", "strip_a", "strip_b", "sets_a").repartition(
        num_partitions, *tile_key
    )
    right = replicated.toDF("member", "strip_b", "strip_a", "sets_b").repartition(
        num_partitions, *tile_key
    )
    return left.join(right.hint("merge"), tile_key).select(
        "sets_a", "sets_b", lit(1).alias("weight")
    )


def _compute_set_sizes(memberships: DataFrame, output_col: str) -> DataFrame:
    return memberships.groupBy("set_id").agg(count("*").alias(output_col))


def _with_set_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add every column of ``sizes`` for both sets of a pair, with the suffixes ``_a`` and ``_b``."""
    for side in "ab":
        names = [
            f"set_{side}" if name == "set_id" else f"{name}_{side}"
            for name in sizes.columns
        ]
        pairs = join_lookup(pairs, sizes.toDF(*names), [f"set_{side}"])
    return pairs


def _jaccard(intersection_size: Column) -> Column:
    return intersection_size / (col("size_a") + col("size_b") - intersection_size)
