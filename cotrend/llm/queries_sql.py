"""DuckDB reference implementations of the queries in ``queries`` that can be expressed in SQL."""

EXACT_COPIES = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first_value(doc_id) OVER ranked AS kept, sha256(content) AS text_sha256
FROM compared
WINDOW ranked AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""

ARCHIVED_PAGES = r"""
WITH payloads AS (SELECT page_id, url, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS original
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN original IS NULL THEN 'response' ELSE 'revisit' END AS record_type, original AS refers_to,
       replace(replace(replace(replace(coalesce(nullif(url, ''), 'about:blank'),
           chr(13), '%0D'), chr(10), '%0A'), chr(9), '%09'), ' ', '%20') AS url
FROM originals
"""

CONVERSATION_DIGESTS = """
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS whole,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS loss
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256
FROM joined
"""
