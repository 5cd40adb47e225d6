"""Connect all 64-bit fingerprints within a Hamming radius using vantage-point trees (Yianilos, 1993).

Each node partitions its points by distance from a vantage point. By the triangle inequality, the distances of two
points within ``reach`` of each other differ by at most ``reach``. If the inner and outer children overlap by that
much, every matching pair is contained in at least one of them, so they can be processed independently.

Distances between 64-bit values concentrate around 32, so an overlap of 3 would replicate a quarter of the points at
every level. When the cumulative overlap down to the leaves would more than double the points, the node forks into
two trees instead, each measuring distance on half of the bits: a matching pair is within half the reach on at least
one half. Forks also break up dense clusters.

Spark builds the top levels of the trees until every leaf, a *shard*, fits in a task, and each task builds the rest
locally. The top levels are built from samples, which affect shard balance but never which pairs are found.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    col,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from termlens.llm.hamming import find_close_positions, find_connected_components
from termlens.sources.scratch import stored

SHARD_SIZE = 1 << 15
MAX_RADIUS = 10

_FINGERPRINT_BITS = 64
_LEAF_SIZE = 256
_SAMPLE_SIZE = 4096
_LEVELS_PER_PASS = 10
_NUM_VANTAGE_CANDIDATES = 3

# A split justifies its overlap only if the larger child holds at most this fraction of the points.
_USEFUL_SHARE = 0.62

_SHARD_KEY = ["shard", "mask", "reach"]
_NODE_FIELDS = (
    "mask",
    "reach",
    "vantage",
    "inner_limit",
    "outer_limit",
    "inner",
    "outer",
)


class _SearchScope(NamedTuple):
    """The matching pairs a node must find: those that differ in at most ``reach`` of the bits in ``mask``."""

    mask: int
    reach: int


class _Split(NamedTuple):
    """A split on distance from the vantage point: inner if <= ``inner_limit``, outer if > ``outer_limit``."""

    mask: int
    vantage: int
    inner_limit: int
    outer_limit: int
    inner: _SearchScope
    outer: _SearchScope

    def children(self, points: np.ndarray) -> list[tuple[np.ndarray, _SearchScope]]:
        distances = np.bitwise_count((points ^ self.vantage) & self.mask)
        return [
            (points[distances <= self.inner_limit], self.inner),
            (points[distances > self.outer_limit], self.outer),
        ]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must contain distinct bigints. Each shard finds all its pairs but returns only a spanning
    forest, so the edge count of a dense cluster is linear in its size.
    """
    if not 0 <= radius <= MAX_RADIUS or shard_size < 2**radius:
        raise ValueError(
            f"the radius must be from 0 to {MAX_RADIUS}, and a shard must hold 2 ** radius points"
        )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points, scope = _read_shard(shard)
        edges = [
            _find_leaf_edges(leaf, radius)
            for leaf in _iter_leaves(points, scope, radius)
        ]
        roots = points[
            find_connected_components(
                len(points), *np.searchsorted(points, np.hstack(edges))
            )
        ]
        non_root = roots != points
        return pa.table(
            {
                "fingerprint": points[non_root].view(np.int64),
                "other": roots[non_root].view(np.int64),
            }
        )

    shards = _assign_shards(fingerprints, radius, shard_size)
    return shards.groupBy(*_SHARD_KEY).applyInArrow(
        find_shard_edges, "fingerprint bigint, other bigint"
    )


def _assign_shards(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Assign points to overlapping shards of at most ``shard_size``, building several tree levels per pass."""

    def build_shard_tree(sample: pa.Table) -> pa.Table:
        points, scope = _read_shard(sample)
        leaf_size = len(points) * shard_size / (2 * sample["count"][0].as_py())
        nodes = np.array(_build_tree(points, scope, radius, leaf_size), np.uint64).view(
            np.int64
        )
        tree = pa.ListArray.from_arrays(
            [0, len(nodes)], pa.StructArray.from_arrays(list(nodes.T), _NODE_FIELDS)
        )
        return sample.select(_SHARD_KEY).slice(0, 1).append_column("tree", tree)

    node_type = ", ".join(f"{name}: bigint" for name in _NODE_FIELDS)
    tree_schema = (
        f"shard bigint, mask bigint, reach bigint, tree array<struct<{node_type}>>"
    )
    root_key = [
        lit(value).cast("bigint").alias(name)
        for name, value in zip(_SHARD_KEY, (0, ~0, radius))
    ]
    points, final_shards = stored(fingerprints.select(*root_key, "fingerprint")), []
    while not (
        oversized := stored(
            points.groupBy(*_SHARD_KEY).count().filter(col("count") > shard_size)
        )
    ).isEmpty():
        final_shards.append(points.join(oversized, _SHARD_KEY, "left_anti"))
        sample = points.join(oversized, _SHARD_KEY).filter(
            pmod(xxhash64("fingerprint", "shard"), "count") < _SAMPLE_SIZE
        )
        trees = stored(
            sample.groupBy(*_SHARD_KEY).applyInArrow(build_shard_tree, tree_schema)
        )
        points = stored(_route_to_leaves(points.join(trees, _SHARD_KEY)))
    return reduce(DataFrame.unionByName, final_shards, points)


def _route_to_leaves(points: DataFrame) -> DataFrame:
    """Route each point through its ``tree`` and return one row per leaf reached."""

    def select_children(index: Column) -> Column:
        node = col("tree")[index]
        distance = bit_count(
            col("fingerprint").bitwiseXOR(node["vantage"]).bitwiseAND(node["mask"])
        )
        return (
            when(distance > node["inner_limit"], array(node["outer"]))
            .when(distance > node["outer_limit"], array(node["inner"], node["outer"]))
            .otherwise(array(node["inner"]))
        )

    levels = sequence(lit(1), lit(_LEVELS_PER_PASS))
    root = array(lit(0).cast("bigint"))
    indexes = aggregate(
        levels, root, lambda nodes, _: flatten(transform(nodes, select_children))
    )
    leaves = points.select(
        "shard",
        "fingerprint",
        inline(transform(indexes, lambda index: col("tree")[index])),
    )
    return leaves.select(
        xxhash64("shard", "inner").alias("shard"), "mask", "reach", "fingerprint"
    )


def _read_shard(shard: pa.Table) -> tuple[np.ndarray, _SearchScope]:
    scope = _SearchScope(
        shard["mask"][0].as_py() % (1 << _FINGERPRINT_BITS), shard["reach"][0].as_py()
    )
    return np.sort(shard["fingerprint"].to_numpy().view(np.uint64)), scope


def _build_tree(
    sample: np.ndarray, scope: _SearchScope, radius: int, leaf_size: float
) -> list[tuple[int, ...]]:
    """Build a tree as breadth-first `_NODE_FIELDS` rows. A leaf is its own inner child and accepts any distance."""
    nodes, queue = [], [(sample, scope, 0)]
    for index, (points, scope, depth) in enumerate(queue):
        split = (
            _choose_split(points, scope, radius, leaf_size)
            if depth < _LEVELS_PER_PASS
            else None
        )
        if split is None:
            nodes.append(
                (*scope, 0, _FINGERPRINT_BITS, _FINGERPRINT_BITS, index, index)
            )
        else:
            limits = split.inner_limit, split.outer_limit
            nodes.append(
                (
                    split.mask,
                    scope.reach,
                    split.vantage,
                    *limits,
                    len(queue),
                    len(queue) + 1,
                )
            )
            queue.extend((*child, depth + 1) for child in split.children(points))
    return [tuple(value % (1 << _FINGERPRINT_BITS) for value in node) for node in nodes]


def _iter_leaves(
    points: np.ndarray, scope: _SearchScope, radius: int
) -> Iterator[np.ndarray]:
    stack = [(points, scope)]
    while stack:
        points, scope = stack.pop()
        if split := _choose_split(points, scope, radius, _LEAF_SIZE):
            stack.extend(split.children(points))
        else:
            yield points


def _find_leaf_edges(points: np.ndarray, radius: int) -> np.ndarray:
    roots = points[
        find_connected_components(
            len(points), *find_close_positions(points[:, None], points[:, None], radius)
        )
    ]
    return np.stack([points, roots])[:, roots != points]


def _choose_split(
    points: np.ndarray, scope: _SearchScope, radius: int, leaf_size: float
) -> _Split | None:
    """Split on the best sampled vantage point, or else fork. Return None if the points fit in a leaf or all match."""
    if len(points) <= leaf_size:
        return None
    varying_bits = int(np.bitwise_or.reduce(points ^ points[0]))
    if varying_bits.bit_count() <= radius:
        return None
    scope = _SearchScope(scope.mask & varying_bits, scope.reach)
    if scope.mask.bit_count() <= scope.reach:
        # The masked bits cannot separate the points further. Widening the scope to all matching pairs is always safe.
        scope = _SearchScope(varying_bits, radius)

    candidates = points[
        np.random.default_rng(len(points)).integers(
            len(points), size=_NUM_VANTAGE_CANDIDATES
        )
    ].tolist()
    max_child_size, boundary, vantage = min(
        (*_find_best_boundary(points, vantage, scope), vantage)
        for vantage in candidates
    )
    if scope.reach == 0 or _is_split_better_than_fork(
        max_child_size / len(points), leaf_size / len(points)
    ):
        return _Split(
            scope.mask, vantage, boundary + scope.reach, boundary, scope, scope
        )
    half_mask = sum(
        [1 << bit for bit in range(_FINGERPRINT_BITS) if scope.mask >> bit & 1][::2]
    )
    return _Split(
        0,
        0,
        0,
        -1,
        _SearchScope(half_mask, scope.reach // 2),
        _SearchScope(scope.mask - half_mask, (scope.reach - 1) // 2),
    )


def _is_split_better_than_fork(child_fraction: float, leaf_fraction: float) -> bool:
    """Return whether repeating this split down to the leaves stays within a fork's 2x replication factor."""
    return (
        child_fraction <= _USEFUL_SHARE
        and (2 * child_fraction) ** math.log(leaf_fraction, child_fraction) <= 2
    )


def _find_best_boundary(
    points: np.ndarray, vantage: int, scope: _SearchScope
) -> tuple[int, int]:
    """Find the split distance that minimizes the larger child's size, and return ``(size, distance)``."""
    distances = np.bitwise_count((points ^ vantage) & scope.mask)
    cum_counts = np.cumsum(
        np.bincount(distances, minlength=_FINGERPRINT_BITS + 1 + scope.reach)
    )
    max_child_sizes = np.maximum(
        cum_counts[scope.reach :], len(points) - cum_counts[: _FINGERPRINT_BITS + 1]
    )
    return int(max_child_sizes.min()), int(max_child_sizes.argmin())
