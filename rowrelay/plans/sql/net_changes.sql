-- One net action per key.
WITH changes AS (
    SELECT *,
           CASE WHEN op IN ('u', 'd') THEN before.id ELSE after.id END AS row_id,
           row_number() OVER (ORDER BY partition_no, offset_no) AS seq
    FROM (SELECT DISTINCT * FROM change_events)
    WHERE (op = 'c' AND after.id IS NOT NULL)
       OR (op = 'd' AND before.id IS NOT NULL)
       OR (op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL)
), net AS (
    SELECT row_id,
           arg_max(op, seq) FILTER (WHERE op <> 'u') AS decided_by,
           arg_max(after, seq) FILTER (WHERE op <> 'd') AS image,
           count(*) AS changes
    FROM changes
    GROUP BY row_id
)
SELECT row_id AS id,
       CASE decided_by WHEN 'c' THEN 'replace' WHEN 'd' THEN 'delete' ELSE 'update' END AS action,
       CASE WHEN decided_by IS DISTINCT FROM 'd' THEN image.name END AS name,
       CASE WHEN decided_by IS DISTINCT FROM 'd' THEN image.kategory END AS kategory,
       changes
FROM net
