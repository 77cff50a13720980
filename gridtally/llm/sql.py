"""DuckDB SQL for the corpus queries that can be expressed entirely in SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER copies AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER copies = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY content ORDER BY code_points DESC, doc_id NULLS FIRST)
"""
