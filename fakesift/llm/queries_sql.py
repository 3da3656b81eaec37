"""DuckDB equivalents of the queries in :mod:`fakesift.llm.queries` that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digests
"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hexadecimal,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes,
       translate(
           array_to_string([lpad(to_base(('0x' || hexadecimal[i : i + 9])::BIGINT, 32), 8, '0')
                            FOR i IN [1, 11, 21, 31]], ''),
           '0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""
