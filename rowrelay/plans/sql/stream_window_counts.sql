-- Changes per hour of commit and operation.
SELECT date_trunc('hour', make_timestamp(source.ts_ms * 1000)) AS window_start, op, count(*) AS changes
FROM (SELECT DISTINCT * FROM change_events)
WHERE op <> '' AND source.ts_ms IS NOT NULL
GROUP BY ALL
