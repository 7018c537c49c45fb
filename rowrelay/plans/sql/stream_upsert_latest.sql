-- Each id as the latest change in the database's log left it.
WITH changes AS (
    SELECT *,
           CASE WHEN op IN ('u', 'd') THEN before.id ELSE after.id END AS row_id,
           row_number() OVER (ORDER BY partition_no, offset_no) AS seq
    FROM (SELECT DISTINCT * FROM change_events)
    WHERE (op = 'c' AND after.id IS NOT NULL)
       OR (op = 'd' AND before.id IS NOT NULL)
       OR (op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL)
), offers AS (
    SELECT after.id AS id, after AS image, source, seq FROM changes WHERE op <> 'd'
    UNION ALL
    SELECT before.id, NULL, source, seq FROM changes WHERE op = 'd' OR (op = 'u' AND before.id <> after.id)
), winners AS (
    SELECT * FROM offers
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY source.commit_lsn DESC NULLS LAST, source.change_lsn DESC NULLS LAST,
                 source.event_serial_no DESC NULLS LAST, seq DESC
    ) = 1
)
SELECT id, image.name AS name, image.kategory AS kategory, source.commit_lsn AS commit_lsn
FROM winners
WHERE image IS NOT NULL
UNION ALL
SELECT id, name, kategory, NULL FROM source_rows WHERE id NOT IN (SELECT id FROM winners)
