-- What the first change since the cut-off says about each id's earlier state.
WITH changes AS (
    SELECT *,
           CASE WHEN op IN ('u', 'd') THEN before.id ELSE after.id END AS row_id,
           row_number() OVER (ORDER BY partition_no, offset_no) AS seq
    FROM (SELECT DISTINCT * FROM change_events)
    WHERE (op = 'c' AND after.id IS NOT NULL)
       OR (op = 'd' AND before.id IS NOT NULL)
       OR (op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL)
), recent AS (
    SELECT * FROM changes WHERE source.ts_ms >= epoch_ms(DATE '2024-03-25')
), touches AS (
    SELECT before.id AS id, 'restore' AS action, before.name AS name, before.kategory AS kategory, seq, 0 AS side
    FROM recent WHERE op <> 'c'
    UNION ALL
    SELECT after.id, 'remove', NULL, NULL, seq, 1 FROM recent WHERE op <> 'd'
)
SELECT id, action, name, kategory
FROM touches
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq, side) = 1
