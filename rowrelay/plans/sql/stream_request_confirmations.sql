-- The shortest delay from each write request to a like change within a minute.
WITH requests AS (
    SELECT request_id,
           TRY_CAST(substr(url_path, 7) AS BIGINT) AS id,
           CASE http_method WHEN 'PUT' THEN 'u' ELSE 'd' END AS wanted_op,
           epoch_us(received_at) // 1000 AS at_ms
    FROM api_requests
    WHERE http_method IN ('PUT', 'DELETE') AND regexp_full_match(url_path, '/data/[0-9]{1,18}')
)
SELECT request_id, id, count(op) > 0 AS confirmed, min(source.ts_ms - at_ms) AS delay_ms
FROM requests
LEFT JOIN change_events ON op = wanted_op AND before.id = id AND source.ts_ms BETWEEN at_ms AND at_ms + 60000
GROUP BY request_id, id
