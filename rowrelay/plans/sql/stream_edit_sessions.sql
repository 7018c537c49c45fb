-- Runs of a row's changes that are at most thirty minutes apart.
WITH changes AS (
    SELECT *,
           CASE WHEN op IN ('u', 'd') THEN before.id ELSE after.id END AS row_id,
           row_number() OVER (ORDER BY partition_no, offset_no) AS seq
    FROM (SELECT DISTINCT * REPLACE (timezone('UTC', msg_ts) AS msg_ts) FROM change_events)
    WHERE (op = 'c' AND after.id IS NOT NULL)
       OR (op = 'd' AND before.id IS NOT NULL)
       OR (op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL)
), gaps AS (
    SELECT *, epoch_us(msg_ts) - lag(epoch_us(msg_ts)) OVER (PARTITION BY row_id ORDER BY msg_ts, seq) AS gap_us
    FROM changes
), numbered AS (
    SELECT *, count(*) FILTER (WHERE gap_us > 1800000000) OVER (PARTITION BY row_id ORDER BY msg_ts, seq) AS burst
    FROM gaps
)
SELECT row_id AS id, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts,
       count(*) AS changes, count(*) FILTER (WHERE op = 'd') AS deletes
FROM numbered
GROUP BY row_id, burst
