-- A replica without a key constraint after the whole log.
WITH changes AS (
    SELECT *,
           CASE WHEN op IN ('u', 'd') THEN before.id ELSE after.id END AS row_id,
           row_number() OVER (ORDER BY partition_no, offset_no) AS seq
    FROM (SELECT DISTINCT * FROM change_events)
    WHERE (op = 'c' AND after.id IS NOT NULL)
       OR (op = 'd' AND before.id IS NOT NULL)
       OR (op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL)
), born AS (
    SELECT id, name, kategory, 0 AS born_at FROM replica_rows
    UNION ALL
    SELECT after.id, after.name, after.kategory, seq FROM changes WHERE op = 'c'
), survivors AS (
    SELECT *, (SELECT arg_max(after, seq) FROM changes WHERE op = 'u' AND row_id = id AND seq > born_at) AS image
    FROM born
    WHERE NOT EXISTS (SELECT 1 FROM changes WHERE op = 'd' AND row_id = id AND seq > born_at)
)
SELECT id,
       CASE WHEN image IS NULL THEN name ELSE image.name END AS name,
       CASE WHEN image IS NULL THEN kategory ELSE image.kategory END AS kategory
FROM survivors
