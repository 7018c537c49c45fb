-- Each placed change once, and each record without a place.
WITH flat AS (
    SELECT source.commit_lsn AS commit_lsn, source.change_lsn AS change_lsn,
           source.event_serial_no AS event_serial_no, op,
           before.id AS before_id, before.name AS before_name, before.kategory AS before_kategory,
           after.id AS after_id, after.name AS after_name, after.kategory AS after_kategory
    FROM (SELECT DISTINCT * FROM change_events)
    WHERE op IN ('c', 'u', 'd')
)
SELECT DISTINCT * FROM flat WHERE commit_lsn IS NOT NULL AND change_lsn IS NOT NULL AND event_serial_no IS NOT NULL
UNION ALL
SELECT * FROM flat WHERE commit_lsn IS NULL OR change_lsn IS NULL OR event_serial_no IS NULL
