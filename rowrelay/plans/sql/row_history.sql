-- Every row version, closed by the next change that touches its id.
WITH changes AS (
    SELECT *,
           CASE WHEN op IN ('u', 'd') THEN before.id ELSE after.id END AS row_id,
           row_number() OVER (ORDER BY partition_no, offset_no) AS seq
    FROM (SELECT DISTINCT * FROM change_events)
    WHERE (op IN ('c', 'r') AND after.id IS NOT NULL)
       OR (op = 'd' AND before.id IS NOT NULL)
       OR (op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL)
), versions AS (
    SELECT *,
           (SELECT min(n.seq) FROM changes n
            WHERE n.seq > v.seq AND (n.row_id = v.after.id OR (n.op <> 'd' AND n.after.id = v.after.id))) AS closed_at
    FROM changes v
    WHERE op <> 'd'
)
SELECT v.after.id AS id,
       row_number() OVER (PARTITION BY v.after.id ORDER BY v.seq) AS version_no,
       v.after.name AS name,
       v.after.kategory AS kategory,
       v.source.ts_ms AS valid_from_ms,
       n.source.ts_ms AS valid_to_ms,
       n.seq IS NULL AS is_current
FROM versions v LEFT JOIN changes n ON n.seq = v.closed_at
