"""Check near-duplicate grouping and fingerprint search against brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from termlens.llm import queries, vantage_trees
from termlens.llm.fingerprints import (
    find_close_pairs,
    compute_fingerprint,
    hamming_similarity,
    compute_neighbourhoods,
)
from termlens.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import documents, generate_edge_case_rows, generate_text
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    get_shuffled_columns,
)


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_reference_pairs(hashes, radius):
    return [
        (a, b)
        for a, b in combinations(sorted(set(hashes)), 2)
        if (a ^ b).bit_count() <= radius
    ]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return components


def generate_clustered_hashes(num_bits, radius, size):
    """Generate random hashes, chains with steps at or just beyond the Hamming radius, and one dense cluster."""
    rng = Random(num_bits + radius)

    def flip_bits(value, num_flips):
        return value ^ sum(1 << bit for bit in rng.sample(range(num_bits), num_flips))

    hashes = [
        0,
        (1 << num_bits) - 1,
        *[rng.getrandbits(num_bits) for _ in range(size // 3)],
    ]
    for _ in range(size // 3):
        hashes.append(
            flip_bits(rng.choice(hashes), rng.choice([radius, radius, radius + 1]))
        )
    return hashes + [
        flip_bits(hashes[5], rng.randint(0, radius + 2)) for _ in range(size // 3)
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("radius", [1, 2, 3, 6])
def test_every_close_pair_shares_a_leaf(radius):
    points = np.unique(
        np.array(
            generate_clustered_hashes(64, radius, 3000) + list(range(1024)), np.uint64
        )
    )
    shares_leaf = np.zeros((len(points), len(points)), bool)
    for leaf in vantage_trees._iter_leaves(
        points, vantage_trees._SearchScope((1 << 64) - 1, radius), radius
    ):
        shares_leaf[np.ix_(*[np.searchsorted(points, leaf)] * 2)] = True
    assert shares_leaf[np.bitwise_count(points[:, None] ^ points) <= radius].all()


def test_trees_prune_nearly_all_comparisons():
    points = np.random.default_rng(0).integers(1 << 64, size=50_000, dtype=np.uint64)
    leaves = vantage_trees._iter_leaves(
        points, vantage_trees._SearchScope((1 << 64) - 1, 3), 3
    )
    assert sum(len(leaf) ** 2 for leaf in leaves) < 0.03 * len(points) ** 2


@pytest.mark.parametrize("size", [20_000, 400_000])
def test_point_replication_stays_bounded_as_corpus_grows(size):
    points = np.random.default_rng(0).integers(1 << 64, size=size, dtype=np.uint64)
    leaves = vantage_trees._iter_leaves(
        points, vantage_trees._SearchScope((1 << 64) - 1, 3), 3
    )
    assert sum(map(len, leaves)) <= 4 * size


def test_small_overlapping_shards_preserve_connected_components(spark):
    hashes = set(generate_clustered_hashes(64, 3, 2400))
    fingerprints_df = create_df(
        spark, [(to_signed_int64(value),) for value in hashes], "fingerprint bigint"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in vantage_trees.find_spanning_edges(
            fingerprints_df, 3, shard_size=150
        ).collect()
    ]
    assert find_connected_components(hashes, edges) == find_connected_components(
        hashes, find_reference_pairs(hashes, 3)
    )


def test_groups_and_deduplicates_edge_cases_and_near_duplicates(spark):
    words = generate_text(7, 1500).split()
    rows = generate_edge_case_rows() + [
        (100 + n, " ".join(words[: 1500 - 6 * n]).upper()) for n in range(12)
    ]
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_reference_pairs(fingerprints, 3)
    )

    def get_canonical_id(value):
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in components[value] and doc_id is not None
        ]
        return min(ids, default=None)

    docs_df = documents(spark, rows, ("fingerprint", "key", "document", "leader"))
    expected = [
        (doc_id, to_signed_int64(value), get_canonical_id(value))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert any(len(members) > 1 for members in components.values())
    assert_same_rows(group_near_duplicates(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(get_canonical_id(value),) for value in set(map(min, components.values()))],
    )


def test_drop_near_duplicates_shuffles_text_once(spark, term_dir, spread_out):
    plan = get_physical_plan(
        drop_near_duplicates(queries.read_documents(spark, term_dir))
    )
    assert (
        sum(
            "document" in columns or len(columns) > 5
            for columns in get_shuffled_columns(plan)
        )
        == 1
    )


def test_query_formats_fingerprints_as_unsigned_hex(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(20)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, f"{compute_reference_simhash(text):016x}", doc_id)
        for doc_id, text in rows
    ]
    assert_same_rows(queries.simhash_near_dedup(spark, str(tmp_path)), expected)


def test_block_tables_find_each_close_pair_once_with_skewed_buckets(spark):
    hashes = generate_clustered_hashes(128, 6, 600)
    hash_counts = Counter(hashes)
    pairs = find_reference_pairs(hashes, 6)
    rows = [(doc_id, value.to_bytes(16, "big")) for doc_id, value in enumerate(hashes)]
    fingerprints_df = create_df(
        spark, [*rows, (None, None)], "doc_id bigint, fingerprint binary"
    )
    expected = [
        (a.to_bytes(16, "big"), b.to_bytes(16, "big"), (a ^ b).bit_count())
        for a, b in pairs
    ]
    assert_same_rows(find_close_pairs(fingerprints_df, strip_size=40), expected)

    neighbourhood_sizes = hash_counts.copy()
    components = find_connected_components(hashes, pairs)
    for a, b in pairs:
        neighbourhood_sizes.update({a: hash_counts[b], b: hash_counts[a]})
    expected = [
        (
            a.to_bytes(16, "big"),
            neighbourhood_sizes[a] - 1,
            min(map(hashes.index, components[a])),
        )
        for a in hash_counts
    ]
    assert_same_rows(compute_neighbourhoods(fingerprints_df, strip_size=40), expected)


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = generate_text(1, 20_000)
    other_text = generate_text(2, 20_000, "ba de fi go hu")
    variants = [
        text.upper().replace(",", ";"),
        text[:-300],
        text[: len(text) // 2] + other_text[: len(text) // 2],
        other_text,
    ]
    pairs_df = create_df(
        spark,
        [*[(text, variant) for variant in variants], (None, " ")],
        "a string, b string",
    )
    similarity_df = pairs_df.select(
        hamming_similarity(compute_fingerprint("a"), compute_fingerprint("b"))
    )
    same, near, half, unrelated, empty = (row[0] for row in similarity_df.collect())
    assert (
        same == empty == 1
        and near > 0.95
        and 0.6 < half < 0.85
        and 0.35 < unrelated < 0.6
    )


def test_empty_input_returns_empty_results(spark):
    docs_df = documents(spark, [])
    assert group_near_duplicates(docs_df).isEmpty()
    assert compute_neighbourhoods(
        docs_df.withColumn("fingerprint", compute_fingerprint("text"))
    ).isEmpty()
