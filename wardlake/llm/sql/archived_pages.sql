-- What the archives must say once they are read back. Five hexadecimal digits make four of base 32.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        substr(
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
            1 + (('0x' || substr(sha1(payload), 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) % 32,
            1
        )
        FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
