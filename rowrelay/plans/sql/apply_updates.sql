-- The replica with the values of each key's last update.
WITH updates AS (
    SELECT before.id AS row_id, after
    FROM change_events
    WHERE op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY before.id ORDER BY partition_no DESC, offset_no DESC) = 1
)
SELECT id,
       CASE WHEN row_id IS NULL THEN name ELSE after.name END AS name,
       CASE WHEN row_id IS NULL THEN kategory ELSE after.kategory END AS kategory
FROM replica_rows LEFT JOIN updates ON id = row_id
