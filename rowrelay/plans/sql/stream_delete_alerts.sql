-- Sliding hours with at least three deletes that are most of their changes.
WITH windows AS (
    SELECT op,
           time_bucket(INTERVAL 15 MINUTE, timezone('UTC', msg_ts)) - to_minutes(unnest(range(0, 60, 15)))
               AS window_start
    FROM (SELECT DISTINCT * FROM change_events)
    WHERE op IN ('c', 'u', 'd')
)
SELECT window_start, count(*) AS changes, count(*) FILTER (WHERE op = 'd') AS deletes
FROM windows
GROUP BY window_start
HAVING deletes >= 3 AND 2 * deletes > changes
