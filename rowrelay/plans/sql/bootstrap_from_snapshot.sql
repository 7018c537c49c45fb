-- A keyed table built from snapshot reads and changes alone.
WITH changes AS (
    SELECT *,
           CASE WHEN op IN ('u', 'd') THEN before.id ELSE after.id END AS row_id,
           row_number() OVER (ORDER BY partition_no, offset_no) AS seq
    FROM (SELECT DISTINCT * FROM change_events)
    WHERE (op IN ('c', 'r') AND after.id IS NOT NULL)
       OR (op = 'd' AND before.id IS NOT NULL)
       OR (op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL)
)
SELECT row_id AS id,
       (arg_max(after, seq)).name AS name,
       (arg_max(after, seq)).kategory AS kategory,
       arg_max(op, seq) = 'r' AS from_snapshot
FROM changes
GROUP BY row_id
HAVING arg_max(op, seq) FILTER (WHERE op <> 'u') IN ('c', 'r')
