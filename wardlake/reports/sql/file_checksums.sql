-- Each delivery's checksum and whether the source listed its hash.
WITH hashed AS (
    SELECT delivery_id, file_name, sha256(content) AS sha256,
        sha1(encode('blob ' || octet_length(content) || chr(0)) || content) AS source_hash
    FROM bundle_files
), listed AS (
    SELECT name AS file_name, list(sha) AS hashes FROM source_listing WHERE sha IS NOT NULL GROUP BY name
)
SELECT delivery_id, file_name, sha256,
    CASE
        WHEN hashes IS NULL THEN 'unchecked'
        WHEN list_contains(hashes, source_hash) THEN 'verified'
        ELSE 'mismatch'
    END AS verdict
FROM hashed LEFT JOIN listed USING (file_name)
