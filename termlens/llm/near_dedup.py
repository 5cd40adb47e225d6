"""Near-duplicate detection using a 64-bit SimHash over word shingles (Charikar, 2002).

Documents are linked if their fingerprints are within a small Hamming distance, and each connected component is a
group. Fingerprints are deduplicated first, then `termlens.llm.vantage_trees` finds the edges between them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, to_json

from termlens.llm.batches import map_text_batches
from termlens.llm.documents import document_key, tie_breaker, row_as_struct
from termlens.llm.hamming import majority_bits, hash_shingles
from termlens.llm.vantage_trees import SHARD_SIZE, find_spanning_edges
from termlens.operators.components import find_component_roots
from termlens.operators.joins import join_lookup
from termlens.operators.key_filter import (
    filter_definite_misses,
    filter_possible_matches,
)
from termlens.operators.keys import deduplicate_by_key
from termlens.sources.scratch import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def shingle_simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash as the bitwise majority of the text's shingle hashes, including repeated shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Texts without words hash to 0.
    """

    def hash_text(utf8: bytes) -> bytes:
        hashes = hash_shingles(utf8.lower().split(), shingle_words)
        return majority_bits(hashes[:, None], np.ones(len(hashes)))

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(hash_text, texts.cast(pa.binary()).to_pylist())), "<i8"
            )
        )

    return map_text_batches(hash_batch, "bigint", text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Grouping depends only on the text, so null and duplicate ids are allowed; ``component_id`` is null only if all
    ids in the group are null. Texts without words are grouped like any others. Other columns are ignored.
    """
    doc_fingerprints, representatives = _compute_duplicate_groups(
        docs, shingle_words, max_distance, shard_size
    )
    grouped = join_lookup(doc_fingerprints, representatives, ["fingerprint"])
    return grouped.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `group_near_duplicates` group, preserving all columns.

    A Bloom filter of non-representative and duplicate keys lets the other rows bypass shuffling their texts.
    """
    members = join_lookup(
        *_compute_duplicate_groups(docs, shingle_words, max_distance, shard_size),
        ["fingerprint"]
    )
    # Serialize the join key to JSON so its type matches on both sides and the join reuses the deduplication shuffle.
    key_counts = members.groupBy(
        to_json("key").alias("key"), (col("key") != col("leader")).alias("loses")
    ).count()
    duplicate_keys = stored(key_counts.filter(col("loses") | (col("count") > 1)))
    keyed_docs = docs.select(to_json(document_key()).alias("key"), row_as_struct())
    deduplicated = deduplicate_by_key(
        filter_possible_matches(keyed_docs, duplicate_keys, ["key"]),
        ["key"],
        [tie_breaker("document")],
    )
    representatives = deduplicated.join(
        duplicate_keys.filter("loses"), "key", "left_anti"
    )
    return (
        filter_definite_misses(keyed_docs, duplicate_keys, ["key"])
        .unionByName(representatives)
        .select("document.*")
    )


def _compute_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and each fingerprint's group representative key (``leader``)."""
    doc_fingerprints = stored(
        docs.select(
            document_key().alias("key"),
            shingle_simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    rank = struct(isnull("key.doc_id").alias("no_id"), "key")
    distinct_fingerprints = stored(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    )
    roots = find_component_roots(
        find_spanning_edges(distinct_fingerprints, max_distance, shard_size),
        "fingerprint",
        "other",
    )
    members = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    representatives = members.groupBy("root").agg(F.min("rank")["key"].alias("leader"))
    return doc_fingerprints, join_lookup(members, representatives, ["root"]).select(
        "fingerprint", "leader"
    )
