-- The row that each read asks for.
WITH reads AS (
    SELECT request_id, TRY_CAST(substr(url_path, 7) AS BIGINT) AS id
    FROM api_requests
    WHERE http_method = 'GET' AND regexp_full_match(url_path, '/data/[0-9]{1,18}')
)
SELECT request_id, reads.id, s.id IS NOT NULL AS found, name, kategory
FROM reads LEFT JOIN source_rows s ON s.id = reads.id
