-- Changes that follow a newer commit to their row.
WITH changes AS (
    SELECT *,
           CASE WHEN op IN ('u', 'd') THEN before.id ELSE after.id END AS row_id,
           row_number() OVER (ORDER BY partition_no, offset_no) AS seq
    FROM (SELECT DISTINCT * FROM change_events)
    WHERE (op = 'c' AND after.id IS NOT NULL)
       OR (op = 'd' AND before.id IS NOT NULL)
       OR (op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL)
)
SELECT partition_no, offset_no, row_id AS id, source.commit_lsn AS commit_lsn,
       max(source.commit_lsn) OVER (PARTITION BY row_id ORDER BY seq) AS newest_lsn
FROM changes
QUALIFY newest_lsn > commit_lsn
