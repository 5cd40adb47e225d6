"""Exact deduplication: documents are grouped by a 128-bit hash, then compared byte for byte within each group.

Texts are duplicates if they match after removing ASCII whitespace. The text with the most code points is kept, as it
preserves the most formatting. Ties are broken by the smallest ``doc_id``, with nulls last.

Only hashes are shuffled to find the groups. Texts are shuffled only if their hash is duplicated, and map-side
deduplication means each task sends just one copy of each text.
"""

from collections.abc import Callable
from functools import reduce
from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    md5,
    replace,
    struct,
    unhex,
    when,
)

from termlens.llm.documents import tie_breaker, row_as_struct, sanitize_text
from termlens.operators.joins import join_lookup
from termlens.operators.key_filter import (
    filter_definite_misses,
    filter_possible_matches,
)
from termlens.operators.keys import deduplicate_by_key
from termlens.sources.scratch import stored

ContentHash = Callable[[Column], Column]


def get_comparison_bytes(text: Column | str) -> Column:
    """Return the bytes used to compare texts: the sanitized text without ASCII whitespace."""
    return reduce(
        lambda acc, char: replace(acc, lit(char)), whitespace, sanitize_text(text)
    ).cast("binary")


def md5_bytes(content: Column) -> Column:
    """Return the binary MD5 digest, the default hash. Collisions can be crafted, but byte comparison resolves them."""
    return unhex(md5(content))


def group_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Return each row as a ``document`` struct with its group's ``keep_id`` and ``group_size`` and a ``kept`` flag.

    Identical rows are counted separately. Rows in a group that tie on length and id get the same ``kept`` value.
    """
    hashed_df = _add_content_hash(docs, content_hash)
    keys = ["hash"]
    groups = _find_duplicate_groups(hashed_df, keys)
    distinct_texts = (
        filter_possible_matches(hashed_df, groups, keys)
        .select("hash", "content")
        .distinct()
    )
    collisions = stored(
        distinct_texts.groupBy("hash")
        .agg((count("*") > 1).alias("collides"))
        .filter("collides")
    )
    if not collisions.isEmpty():
        collision_key = when(col("collides"), col("content")).otherwise(lit(b""))
        hashed_df = hashed_df.join(collisions, "hash", "left").withColumn(
            "witness", collision_key
        )
        keys = ["hash", "witness"]
        groups = _find_duplicate_groups(hashed_df, keys)
    best_rank = coalesce("best", "rank")
    return join_lookup(hashed_df, groups, keys, "left").select(
        "document",
        best_rank["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (best_rank == col("rank")).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group defined by `group_exact_duplicates`."""
    hashed_df = _add_content_hash(docs, content_hash)
    groups = _find_duplicate_groups(hashed_df, ["hash"])
    order_by = [col("rank"), tie_breaker("document")]
    deduped_df = deduplicate_by_key(
        filter_possible_matches(hashed_df, groups, ["hash"]),
        ["hash", "content"],
        order_by,
    )
    return (
        filter_definite_misses(hashed_df, groups, ["hash"])
        .unionByName(deduped_df)
        .select("document.*")
    )


def _add_content_hash(docs: DataFrame, content_hash: ContentHash) -> DataFrame:
    rank = struct(
        (-length(sanitize_text())).alias("negated_length"),
        isnull("doc_id").alias("no_id"),
        "doc_id",
    )
    df = docs.select(
        row_as_struct(),
        rank.alias("rank"),
        get_comparison_bytes("text").alias("content"),
    )
    # Make the hash non-nullable so that joins do not add a null check that would compute it a second time.
    return df.withColumn("hash", coalesce(content_hash(col("content")), lit(b"")))


def _find_duplicate_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    groups = df.groupBy(*keys).agg(
        F.min("rank").alias("best"), count("*").alias("group_size")
    )
    return stored(groups.filter(col("group_size") > 1))
