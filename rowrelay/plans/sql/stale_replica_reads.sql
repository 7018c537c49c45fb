WITH reads AS (
    SELECT request_id, received_at, CAST(substr(url_path, 7) AS BIGINT) AS id
    FROM api_requests
    WHERE http_method = 'GET' AND regexp_full_match(url_path, '/data/[0-9]{1,18}')
), touched AS (
    SELECT unnest(CASE op WHEN 'c' THEN [after.id] WHEN 'd' THEN [before.id] ELSE [before.id, after.id] END) AS id,
           source.ts_ms AS commit_ms, msg_ts
    FROM change_events
    WHERE op IN ('c', 'd') OR (op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL)
)
SELECT request_id, reads.id,
       max(commit_ms) AS source_ms,
       max(commit_ms) FILTER (msg_ts <= received_at) AS replica_ms,
       source_ms IS DISTINCT FROM replica_ms AS stale
FROM reads
LEFT JOIN touched ON touched.id = reads.id AND 1000 * CAST(commit_ms AS HUGEINT) <= epoch_us(received_at)
GROUP BY request_id, reads.id
