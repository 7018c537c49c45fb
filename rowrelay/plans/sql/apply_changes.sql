-- The keyed table after the log; its own rows count as creates that come first.
WITH changes AS (
    SELECT *,
           CASE WHEN op IN ('u', 'd') THEN before.id ELSE after.id END AS row_id,
           row_number() OVER (ORDER BY partition_no, offset_no) AS seq
    FROM (SELECT DISTINCT * FROM change_events)
    WHERE (op = 'c' AND after.id IS NOT NULL)
       OR (op = 'd' AND before.id IS NOT NULL)
       OR (op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL)
), steps AS (
    SELECT row_id, seq, op, after FROM changes
    UNION ALL
    SELECT id, 0, 'c', struct_pack(id, name, kategory) FROM source_rows
)
SELECT row_id AS id,
       (arg_max(after, seq)).name AS name,
       (arg_max(after, seq)).kategory AS kategory
FROM steps
GROUP BY row_id
HAVING arg_max(op, seq) FILTER (WHERE op <> 'u') = 'c'
