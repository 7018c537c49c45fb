-- A change that follows n deletes of its key hits that key's document number n + 1.
WITH changes AS (
    SELECT *,
           CASE WHEN op IN ('u', 'd') THEN before.id ELSE after.id END AS row_id,
           row_number() OVER (ORDER BY partition_no, offset_no) AS seq
    FROM (SELECT DISTINCT * FROM change_events)
    WHERE (op = 'c' AND after.id IS NOT NULL)
       OR (op = 'd' AND before.id IS NOT NULL)
       OR (op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL)
), hits AS (
    SELECT row_id, seq, op, after,
           count(*) FILTER (WHERE op = 'd') OVER (PARTITION BY row_id ORDER BY seq) + CAST(op = 'u' AS INT) AS place
    FROM changes
    WHERE op <> 'c'
), last_hits AS (
    SELECT * FROM hits QUALIFY seq = max(seq) OVER (PARTITION BY row_id, place)
), queued AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY doc_id) AS place FROM replica_docs
)
SELECT doc_id, id,
       CASE WHEN op IS NULL THEN name ELSE after.name END AS name,
       CASE WHEN op IS NULL THEN kategory ELSE after.kategory END AS kategory,
       tags, view_count
FROM queued LEFT JOIN last_hits ON id = row_id AND queued.place = last_hits.place
WHERE op IS DISTINCT FROM 'd'
