-- Changes that do not fit the row that the keyed table holds just before them.
WITH steps AS (
    SELECT partition_no, offset_no, op, before, if(op = 'd', NULL, after) AS written,
           CASE WHEN op IN ('u', 'd') THEN before.id ELSE after.id END AS id
    FROM (SELECT DISTINCT * FROM change_events)
    WHERE (op = 'c' AND after.id IS NOT NULL)
       OR (op = 'd' AND before.id IS NOT NULL)
       OR (op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL)
    UNION ALL
    SELECT NULL, NULL, 'c', NULL, struct_pack(id, name, kategory), id FROM source_rows
), met AS (
    SELECT *, CASE WHEN last_value(nullif(op, 'u') IGNORE NULLS) OVER earlier = 'c'
                   THEN last_value(written IGNORE NULLS) OVER earlier END AS held
    FROM steps
    WINDOW earlier AS (
        PARTITION BY id ORDER BY partition_no NULLS FIRST, offset_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT partition_no, offset_no, op, id,
       CASE WHEN op = 'c' THEN if(held IS NULL, NULL, 'duplicate_create')
            WHEN held IS NULL THEN 'missing_row'
            WHEN held.name IS DISTINCT FROM before.name OR held.kategory IS DISTINCT FROM before.kategory
            THEN 'stale_before' END AS conflict,
       held.name AS held_name, held.kategory AS held_kategory
FROM met
WHERE conflict IS NOT NULL
