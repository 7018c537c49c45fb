-- The replica with false None texts made null and equal rows collapsed.
WITH repaired AS (
    SELECT r.id,
           CASE WHEN s.name = 'None' THEN r.name ELSE nullif(r.name, 'None') END AS name,
           CASE WHEN s.kategory = 'None' THEN r.kategory ELSE nullif(r.kategory, 'None') END AS kategory
    FROM replica_rows r LEFT JOIN source_rows s ON r.id = s.id
)
SELECT id, name, kategory, count(*) AS copies, id IS NOT NULL AND count(*) OVER (PARTITION BY id) > 1 AS contested
FROM repaired
GROUP BY id, name, kategory
