"""Tests comparing generic operators with brute-force results, using the query plans chosen for large inputs."""

import itertools
from collections import Counter, defaultdict
from math import isqrt
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc_nulls_last, col, ntile

from termlens.operators.components import find_component_roots
from termlens.operators.key_filter import (
    filter_definite_misses,
    filter_possible_matches,
    bloom_anti_join,
)
from termlens.operators.keys import KeyViolationError, validate_primary_key
from termlens.operators.overlap import compute_set_overlaps, find_similarity_edges
from termlens.operators.quantiles import exact_quantiles
from termlens.operators.ranking import with_running_totals, with_tiles
from tests.support import assert_same_rows, create_df

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(params=[0, 10_000], ids=["sort", "top-k"])
def either_selection(request, monkeypatch):
    monkeypatch.setattr("termlens.operators.ranking._TOP_ROWS", request.param)


@pytest.mark.parametrize(
    ("size", "tiles"), [(0, 4), (2, 4), (5, 4), (403, 4), (403, 10)]
)
def test_tiles_match_ntile(spark, either_selection, size, tiles):
    rng = Random(size)
    totals = [rng.choice([0, 0, None, rng.randint(-5, 50)]) for _ in range(size)]
    df = create_df(
        spark, zip(totals, rng.sample(range(size), size)), "total long, id long"
    )
    expected = df.withColumn(
        "tile", ntile(tiles).over(Window.orderBy(asc_nulls_last("total"), "id"))
    )
    assert_same_rows(with_tiles(df, ["total", "id"], tiles, "tile"), expected)


def test_grouped_tiles_match_ntile_for_extreme_values(spark, either_selection):
    rng = Random(5)
    values = [
        -(2**63),
        2**63 - 1,
        None,
        *range(10**9, 10**9 + 5),
        *[rng.getrandbits(40) for _ in range(5)],
    ]
    df = create_df(
        spark,
        [(isqrt(n) // 3, rng.choice(values), n) for n in range(226)],
        "g int, total long, id long",
    )
    expected = ntile(4).over(
        Window.partitionBy("g").orderBy(asc_nulls_last("total"), "id")
    )
    assert_same_rows(
        with_tiles(df, ["total", "id"], 4, "tile", by=["g"]),
        df.withColumn("tile", expected),
    )


def test_additional_columns_use_same_tile_boundaries(spark, either_selection):
    # Group 1's tiles start at totals 10, 20, 30 and null; group 2 has one row, and group 3 does not exist.
    rows = [
        (1, 10, 1, 1, 25),
        (1, 20, 2, 1, 30),
        (1, 30, 3, 1, None),
        (1, None, 4, 3, 99),
        (2, 0, 5, 1, None),
    ]
    df = create_df(
        spark, rows, "g int, total long, id long, other_g int, other_total long"
    )
    tiled_df = with_tiles(
        df,
        ["total", "id"],
        4,
        "tile",
        ["g"],
        {"other": {"g": "other_g", "total": "other_total"}},
    )
    assert_same_rows(
        tiled_df.select("id", "tile", "other"),
        [(1, 1, 2), (2, 2, 2), (3, 3, 3), (4, 4, 1), (5, 1, 4)],
    )


def test_running_totals_span_range_partitions_of_skewed_group(spark):
    rng = Random(1)
    rows = [
        (rng.choice([1, 1, 1, 1, None, 2, 3]), value, rng.randint(-3, 9))
        for value in range(300)
    ]
    expected = [
        (
            *row,
            sum(w for g, v, w in rows if g == row[0] and v < row[1]),
            sum(w for g, _, w in rows if g == row[0]),
        )
        for row in rows
    ]
    totals = with_running_totals(
        create_df(spark, rows, "g int, v int, w int"), ["g"], ["v"], ["w"]
    )
    assert_same_rows(totals.select("g", "v", "w", "w_before", "w_total"), expected)


def test_running_totals_span_many_chunks_of_single_group(spark):
    size, id_col = 300_000, col("id")
    totals = with_running_totals(
        spark.range(size).withColumn("w", id_col), [], ["id"], ["w"]
    )
    is_correct = (col("w_before") * 2 == id_col * (id_col - 1)) & (
        col("w_total") == sum(range(size))
    )
    assert totals.filter(is_correct).count() == size


@pytest.mark.parametrize(
    ("method", "numpy_method"), [("hazen", "hazen"), ("inclusive", "linear")]
)
def test_quantiles_match_numpy(spark, method, numpy_method):
    rng = Random(2)
    groups = {
        size: [float(rng.choice([0, rng.randint(-9, 99)])) for _ in range(size)]
        for size in (1, 2, 7, 500)
    }
    counts = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    quantiles = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99}
    result = exact_quantiles(
        create_df(spark, counts, "key int, value double, count long"),
        ["key"],
        quantiles,
        method,
    )
    expected = [
        (
            key,
            len(values),
            *np.quantile(
                values, list(quantiles.values()), method=numpy_method
            ).tolist(),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "rows",
    [[(1, 1), (1, 2), (1, 1)], [(1, 1), (None, 2)]],
    ids=["repeated", "incomplete"],
)
def test_rejects_duplicate_or_null_primary_keys(spark, rows):
    with pytest.raises(KeyViolationError):
        validate_primary_key(create_df(spark, rows, "a int, b int"), ["a", "b"])


@pytest.fixture(scope="module")
def sets():
    """Generate sets of varying sizes, with three hub members that belong to most of them."""
    rng = Random(3)
    members_by_set = defaultdict(set)
    for member in range(260):
        start_id = int(40 * rng.random() ** 3)
        for set_id in rng.sample(range(start_id, start_id + 4), rng.randint(1, 3)):
            members_by_set[set_id].add(member)
    for hub in (1000, 1001, 1002):
        for set_id in rng.sample(range(50), 35):
            members_by_set[set_id].add(hub)
    return members_by_set


def create_membership_df(spark, sets):
    return create_df(
        spark,
        [(key, member) for key in sets for member in sets[key]],
        "set_id long, member long",
    )


def compute_reference_overlaps(sets):
    pairs = itertools.combinations(sorted(sets), 2)
    return [
        (a, b, n, n / len(sets[a] | sets[b]))
        for a, b in pairs
        if (n := len(sets[a] & sets[b]))
    ]


def test_overlap_counts_include_all_hub_members(spark, sets):
    assert_same_rows(
        compute_set_overlaps(create_membership_df(spark, sets), hub_sets=4),
        compute_reference_overlaps(sets),
    )


def find_blocks(edges):
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return {component for component in components if len(component) > 1}


@pytest.mark.parametrize("threshold", [0.25, 0.5])
def test_similarity_edges_preserve_connected_components_with_hubs(
    spark, sets, threshold
):
    expected = {
        (a, b)
        for a, b, _, jaccard in compute_reference_overlaps(sets)
        if jaccard >= threshold
    }
    edges = find_similarity_edges(
        create_membership_df(spark, sets), threshold, hub_sets=4
    ).collect()
    assert find_blocks(edges) == find_blocks(expected)


@pytest.mark.parametrize(
    ("own_members", "blocks"),
    [(3, set()), (1, {frozenset(range(20_000))})],
    ids=["none", "one"],
)
def test_edge_count_is_linear_for_hub_in_many_small_sets(spark, own_members, blocks):
    sets = {
        key: [-1, *range(key * own_members, (key + 1) * own_members)]
        for key in range(20_000)
    }
    edges = find_similarity_edges(create_membership_df(spark, sets), 0.25).collect()
    assert (
        len(edges) <= len(sets)
        and {frozenset(itertools.chain(*edges))} - {frozenset()} == blocks
    )
    assert len({edge.set_b for edge in edges}) == len(blocks)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 10)
    candidates_df = filter_possible_matches(df, keys_df, ["id"])
    assert keys_df.exceptAll(candidates_df).isEmpty() and candidates_df.count() < 10_100
    assert (
        candidates_df.count() + filter_definite_misses(df, keys_df, ["id"]).count()
        == 100_000
    )
    assert bloom_anti_join(df, keys_df, ["id"]).count() == 90_000


def test_connected_components_of_chain_star_and_clique(spark):
    chain = Random(4).sample(range(-60, 60), 120)
    star = range(200, 260)
    clique = range(300, 306)
    edges = [
        *itertools.pairwise(chain),
        *[(259, leaf) for leaf in star],
        *itertools.permutations(clique, 2),
    ]
    edges.append((999, 999))
    expected = [
        (node, min(nodes))
        for nodes in (chain, star, clique)
        for node in nodes
        if node != min(nodes)
    ]
    assert_same_rows(
        find_component_roots(create_df(spark, edges, "a long, b long"), "a", "b"),
        expected,
    )
