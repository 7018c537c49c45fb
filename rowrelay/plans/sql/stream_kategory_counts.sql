-- Rows per kategory, from the initial table and the images.
WITH changes AS (
    SELECT *,
           CASE WHEN op IN ('u', 'd') THEN before.id ELSE after.id END AS row_id,
           row_number() OVER (ORDER BY partition_no, offset_no) AS seq
    FROM (SELECT DISTINCT * FROM change_events)
    WHERE (op = 'c' AND after.id IS NOT NULL)
       OR (op = 'd' AND before.id IS NOT NULL)
       OR (op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL)
), entries AS (
    SELECT kategory, 'initial' AS kind FROM source_rows
    UNION ALL
    SELECT after.kategory, 'added' FROM changes WHERE op <> 'd'
    UNION ALL
    SELECT before.kategory, 'removed' FROM changes WHERE op <> 'c'
)
SELECT kategory,
       count(*) FILTER (WHERE kind = 'initial') AS initial,
       count(*) FILTER (WHERE kind = 'added') AS added,
       count(*) FILTER (WHERE kind = 'removed') AS removed,
       count(*) - 2 * count(*) FILTER (WHERE kind = 'removed') AS row_count
FROM entries
GROUP BY kategory
