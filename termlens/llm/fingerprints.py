"""Document fingerprinting with a weighted 128-bit SimHash and similarity search over permuted block tables.

Terms are word bigrams, lowercased and stripped of ASCII punctuation. Unigrams would make all long texts in the same
language look similar. Each bit is set by a majority vote over the term hashes, weighted by log term frequency, so
the fraction of matching bits reflects the angle between two texts' term vectors.

The search splits fingerprints into ``radius + 2`` blocks. Two fingerprints within the radius match in at least two
blocks, so they share a bucket in one of the tables keyed by a pair of blocks (Manku et al., "Detecting
Near-Duplicates for Web Crawling", 2007). A pair is counted only in the first matching table. To handle skew, large
buckets are split into strips, and each pair of strips is compared independently as a *tile*.
"""

from collections.abc import Callable, Iterator
from itertools import combinations, pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from termlens.llm.batches import map_text_batches, utf8_view
from termlens.llm.hamming import (
    find_close_positions,
    majority_bits,
    hash_shingles,
    find_connected_components,
)
from termlens.operators.components import find_component_roots
from termlens.operators.joins import join_lookup
from termlens.operators.key_filter import filter_possible_matches
from termlens.session import shuffle_partitions
from termlens.sources.scratch import stored

FINGERPRINT_BYTES = 16
HAMMING_RADIUS = 6
STRIP_SIZE = 1024

_TERM_WORDS = 2
_KEY_BLOCKS = 2
_UNIT_WEIGHT = 8
_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))

# One item per tile: its slice of the batch's members, and the tile-relative left and right indices of close pairs.
_ClosePairs = Iterator[tuple[slice, np.ndarray, np.ndarray]]


def compute_fingerprint(text: Column | str) -> Column:
    """Compute a 16-byte fingerprint that depends only on the text. Texts without words yield all zeros."""

    def simhash(content: str) -> bytes:
        words = content.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
        terms, counts = np.unique(hash_shingles(words, _TERM_WORDS), return_counts=True)
        return majority_bits(
            np.column_stack([terms, _splitmix64_finalize(terms)]),
            np.round(_UNIT_WEIGHT * (1 + np.log(counts))),
        )

    return map_text_batches(
        lambda texts: pa.array(map(simhash, texts.to_pylist()), pa.binary()),
        "binary",
        text,
    )


def _splitmix64_finalize(hashes: np.ndarray) -> np.ndarray:
    """Derive another 64 bits from each hash using the SplitMix64 finalizer."""
    hashes = (hashes ^ hashes >> 30) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ hashes >> 27) * 0x94D049BB133111EB
    return hashes ^ hashes >> 31


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Hamming distance between two fingerprints."""

    def read_uint32(fingerprint: Column | str, start: int) -> Column:
        return conv(F.hex(substring(fingerprint, start + 1, 4)), 16, 10).cast("bigint")

    return sum(
        bit_count(read_uint32(left, start).bitwiseXOR(read_uint32(right, start)))
        for start in range(0, FINGERPRINT_BYTES, 4)
    )


def hamming_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / (8 * FINGERPRINT_BYTES)


def find_close_pairs(
    df: DataFrame, radius: int = HAMMING_RADIUS, strip_size: int = STRIP_SIZE
) -> DataFrame:
    """Return all pairs of distinct ``fingerprint`` values within ``radius`` bits as ``low``, ``high``, ``distance``."""

    def emit_pairs(members: pa.StructArray, tiles: _ClosePairs) -> Iterator[list]:
        for tile, left, right in tiles:
            fingerprints = members.field("fingerprint")[tile]
            yield [fingerprints.take(left), fingerprints.take(right)]

    pairs = _search_close_pairs(
        _aggregate_by_fingerprint(df),
        radius,
        strip_size,
        emit_pairs,
        {"left": "binary", "right": "binary"},
    )
    pair_columns = least("left", "right").alias("low"), greatest("left", "right").alias(
        "high"
    )
    return pairs.select(*pair_columns, distance("left", "right").alias("distance"))


def compute_neighbourhoods(
    df: DataFrame, radius: int = HAMMING_RADIUS, strip_size: int = STRIP_SIZE
) -> DataFrame:
    """Compute ``n_links`` and ``class_id`` for each distinct ``fingerprint`` in materialized rows with a ``doc_id``.

    ``n_links`` is the number of other rows, including duplicates, within ``radius`` of a row with this fingerprint.
    ``class_id`` is the smallest id in the connected component. Pairs are counted in the task that finds them and
    are never materialized. Null fingerprints are excluded.
    """

    def summarize_tiles(members: pa.StructArray, tiles: _ClosePairs) -> Iterator[list]:
        copies = members.field("copies").to_numpy()
        roots = np.arange(len(members))
        neighbour_counts = np.zeros(len(members), np.int64)
        for tile, left, right in tiles:
            roots[tile] = tile.start + find_connected_components(
                tile.stop - tile.start, left, right
            )
            np.add.at(neighbour_counts[tile], left, copies[tile][right])
            np.add.at(neighbour_counts[tile], right, copies[tile][left])
        fingerprints = members.field("fingerprint")
        linked = np.flatnonzero(neighbour_counts)
        yield [
            fingerprints.take(linked),
            fingerprints.take(roots[linked]),
            neighbour_counts[linked],
        ]

    fingerprint_counts = _aggregate_by_fingerprint(
        df, F.min("doc_id").alias("first_id")
    )
    column_types = {"fingerprint": "binary", "other": "binary", "nearby": "bigint"}
    edges = stored(
        _search_close_pairs(
            fingerprint_counts, radius, strip_size, summarize_tiles, column_types
        )
    )
    members = stored(
        fingerprint_counts.join(
            edges.groupBy("fingerprint").agg(F.sum("nearby").alias("nearby")),
            "fingerprint",
            "left",
        )
        .join(
            find_component_roots(edges, "fingerprint", "other").toDF(
                "fingerprint", "root"
            ),
            "fingerprint",
            "left",
        )
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    class_ids = members.groupBy("root").agg(F.min("first_id").alias("class_id"))
    n_links = col("copies") - 1 + coalesce("nearby", lit(0))
    return join_lookup(members, class_ids, ["root"]).select(
        "fingerprint", n_links.alias("n_links"), "class_id"
    )


def _aggregate_by_fingerprint(df: DataFrame, *aggregates: Column) -> DataFrame:
    non_null = df.filter(isnotnull("fingerprint"))
    return stored(
        non_null.groupBy("fingerprint").agg(count("*").alias("copies"), *aggregates)
    )


def _build_block_tables(radius: int) -> list[tuple[range, ...]]:
    """Return the byte ranges that form each table's key."""
    num_blocks = radius + _KEY_BLOCKS
    if not _KEY_BLOCKS <= num_blocks <= FINGERPRINT_BYTES:
        raise ValueError(
            f"the radius must be from 0 to {FINGERPRINT_BYTES - _KEY_BLOCKS}"
        )
    bounds = [
        block * FINGERPRINT_BYTES // num_blocks for block in range(num_blocks + 1)
    ]
    return list(
        combinations(
            [range(start, stop) for start, stop in pairwise(bounds)], _KEY_BLOCKS
        )
    )


def _build_tiles(
    fingerprint_counts: DataFrame, tables: list[tuple[range, ...]], strip_size: int
) -> DataFrame:
    """Return the ``table`` and ``members``, sorted by strip, of every tile that may contain a close pair."""

    def hash_bucket_key(table: int) -> Column:
        blocks = [
            substring("fingerprint", block.start + 1, len(block))
            for block in tables[table]
        ]
        return xxhash64(lit(table), *blocks)

    buckets = posexplode(array(*map(hash_bucket_key, range(len(tables))))).alias(
        "table", "bucket"
    )
    entries = fingerprint_counts.select("fingerprint", "copies", buckets)
    candidate_buckets = stored(
        entries.groupBy("bucket").count().filter(col("count") > 1)
    )
    num_strips = ceil(col("count") / strip_size)
    tile_keys = ["table", "bucket", "low_strip", "high_strip"]
    return (
        filter_possible_matches(entries, candidate_buckets, ["bucket"])
        .join(candidate_buckets, "bucket")
        .withColumn("strip", pmod(xxhash64("fingerprint"), num_strips))
        .withColumn("partner", explode(sequence(lit(0), num_strips - 1)))
        .withColumns(
            {
                "low_strip": least("strip", "partner"),
                "high_strip": greatest("strip", "partner"),
            }
        )
        .repartition(shuffle_partitions(fingerprint_counts.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            sort_array(collect_list(struct("strip", "fingerprint", "copies"))).alias(
                "members"
            ),
            count_if(col("strip") == col("low_strip")).alias("low_members"),
            count_if(col("strip") == col("high_strip")).alias("high_members"),
        )
        .select("members", "table", "low_members", "high_members")
    )


def _search_close_pairs(
    fingerprint_counts: DataFrame,
    radius: int,
    strip_size: int,
    emit: Callable,
    column_types: dict[str, str],
) -> DataFrame:
    """Call ``emit`` with each batch's members and per-tile close pairs. ``column_types`` is the output schema."""
    tables = _build_block_tables(radius)
    is_key_byte = [
        [any(byte in block for block in table) for byte in range(FINGERPRINT_BYTES)]
        for table in tables
    ]
    masks = (np.array(is_key_byte, np.uint8) * 0xFF).view(np.uint64)

    def find_tile_pairs(batch: pa.RecordBatch, fingerprints: np.ndarray) -> _ClosePairs:
        bounds = np.cumsum([0, *batch["members"].value_lengths().to_pylist()]).tolist()
        for (start, stop), table, low_count, high_count in zip(
            pairwise(bounds), *[c.to_pylist() for c in batch.columns[1:]]
        ):
            tile = fingerprints[start:stop]
            high_offset = stop - start - high_count
            left, right = find_close_positions(
                tile[:low_count], tile[high_offset:], radius
            )
            is_ordered = left < right + high_offset
            left = left[is_ordered]
            right = right[is_ordered] + high_offset
            is_first_match = (
                _find_first_matching_table(tile[left] ^ tile[right], masks) == table
            )
            if is_first_match.any():
                yield slice(start, stop), left[is_first_match], right[is_first_match]

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            fingerprints = (
                utf8_view(members.field("fingerprint"))[0]
                .view(np.uint64)
                .reshape(len(members), -1)
            )
            for arrays in emit(members, find_tile_pairs(batch, fingerprints)):
                yield pa.record_batch(arrays, names=list(column_types))

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return _build_tiles(fingerprint_counts, tables, strip_size).mapInArrow(
        search_batches, schema
    )


def _find_first_matching_table(
    differences: np.ndarray, masks: np.ndarray
) -> np.ndarray:
    """For each XOR difference, return the index of the first table whose key has no differing bits."""
    return (differences[:, None, :] & masks).any(axis=2).argmin(axis=1)
