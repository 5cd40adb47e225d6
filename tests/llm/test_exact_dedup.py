"""Tests for exact deduplication using hand-written cases, forced hash collisions and a SQL reference."""

import duckdb
import pytest
from pyspark.sql.functions import substring

from termlens.llm import queries
from termlens.llm.duckdb_sql import EXACT_DUPLICATES_SQL
from termlens.llm.exact_dedup import (
    drop_exact_duplicates,
    group_exact_duplicates,
    md5_bytes,
)
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows

LONG_TEXT = generate_text(1, 50_000)
CONFLICTING_COLUMNS = ("hash", "content", "rank", "document", "kept", "a.b")

# doc_id, text, keep_id, group_size, kept
CASES = [
    (1, "a b", 3, 4, False),
    (4, "a\t b", 3, 4, False),
    (3, "ab\r\n", 3, 4, True),
    (None, " a b", 3, 4, False),
    (5, "A b", 5, 1, True),
    (6, "a b", 6, 1, True),
    (7, None, 9, 3, False),
    (8, "", 9, 3, False),
    (9, "\x0b\x0c", 9, 3, True),
    (10, LONG_TEXT, 10, 2, True),
    (10, LONG_TEXT, 10, 2, True),
    (11, LONG_TEXT + "x", 11, 1, True),
    (None, "alone", None, 1, True),
]


def colliding_hash(content):
    return substring(content, 1, 1)


@pytest.mark.parametrize("content_hash", [md5_bytes, colliding_hash])
def test_deduplicates_by_content_regardless_of_hash_collisions(
    spark, spread_out, content_hash
):
    docs = documents(spark, [case[:2] for case in CASES], CONFLICTING_COLUMNS)
    groups = group_exact_duplicates(docs, content_hash)
    assert_same_rows(
        groups.select(
            "document.doc_id", "document.text", "keep_id", "group_size", "kept"
        ),
        CASES,
    )
    deduplicated_df = drop_exact_duplicates(docs, content_hash)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {case[:2] for case in CASES if case[-1]},
    )


def test_empty_input_produces_no_groups(spark):
    docs = documents(spark, [])
    assert (
        group_exact_duplicates(docs).isEmpty() and drop_exact_duplicates(docs).isEmpty()
    )


def test_query_matches_sql(spark, term_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{term_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            queries.exact_dedup(spark, term_dir),
            connection.sql(EXACT_DUPLICATES_SQL).fetchall(),
        )
