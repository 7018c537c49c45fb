-- The rows that no delete names.
SELECT id, name, kategory
FROM source_rows
WHERE id NOT IN (
    SELECT TRY_CAST(substr(url_path, 7) AS BIGINT)
    FROM api_requests
    WHERE http_method = 'DELETE' AND regexp_full_match(url_path, '/data/[0-9]{1,18}')
)
