"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW best_first AS (PARTITION BY content ORDER BY size DESC, doc_id)
"""

WARC_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
stored AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM stored
"""

FREQUENT_LINE_REMOVAL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
judged AS (SELECT key, key <> '' AND count(DISTINCT doc_id) >= 10 AS goes FROM keyed GROUP BY key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '')) AS kept_sha256
FROM keyed JOIN judged USING (key)
GROUP BY doc_id
"""
