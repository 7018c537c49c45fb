-- The replica without the deleted keys.
SELECT id, name, kategory
FROM replica_rows r
WHERE NOT EXISTS (SELECT 1 FROM change_events WHERE op = 'd' AND before.id = r.id)
