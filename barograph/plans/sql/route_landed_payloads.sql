-- The kind of each download. In hexadecimal, 7B is a brace and 504B is PK.
SELECT
    file_id, geo, dataset,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 OR payload IS NULL THEN 'failed'
        WHEN content_type ILIKE '%application/json%' OR regexp_matches(hex(payload), '^(20|0[9A-D])*7B') THEN 'json'
        WHEN content_type ILIKE '%application/zip%' OR starts_with(hex(payload), '504B') THEN 'zip'
        ELSE 'csv'
    END AS payload_kind,
    octet_length(payload) AS n_bytes
FROM landed_files
