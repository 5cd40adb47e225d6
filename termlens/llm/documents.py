"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)


def sanitize_text(text: Column | str = "text") -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts even if ``doc_id`` is null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def row_as_struct() -> Column:
    """Pack all columns into a ``document`` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("document")


def tie_breaker(row: Column | str) -> Column:
    """Return an arbitrary but deterministic sort key for a struct, regardless of its field types."""
    return xxhash64(to_json(row))
