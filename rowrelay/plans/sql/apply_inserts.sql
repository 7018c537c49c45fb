-- The replica plus the row of every create.
SELECT id, name, kategory FROM replica_rows
UNION ALL
SELECT after.id, after.name, after.kategory
FROM (SELECT DISTINCT * FROM change_events)
WHERE op = 'c' AND after.id IS NOT NULL
