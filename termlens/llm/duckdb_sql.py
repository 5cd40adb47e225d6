"""DuckDB reference query for exact deduplication. The other operators are tested against plain Python."""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first(doc_id) OVER (copies ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id,
       count(*) OVER copies AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, text, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""
