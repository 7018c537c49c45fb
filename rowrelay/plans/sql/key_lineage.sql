-- Each original row, followed from move to move until nothing moves it or a delete ends it.
WITH RECURSIVE departures AS (
    SELECT before.id AS old_id, if(op = 'd', before.id, after.id) AS new_id, op = 'd' AS deletes,
           row_number() OVER (ORDER BY partition_no, offset_no) AS seq
    FROM (SELECT DISTINCT * FROM change_events)
    WHERE (op = 'd' AND before.id IS NOT NULL) OR (op = 'u' AND before.id <> after.id)
), turns AS (
    SELECT *, lag(seq, 1, 0) OVER (PARTITION BY old_id ORDER BY seq) AS since FROM departures
), walk (origin_id, final_id, moves, is_deleted, arrived) AS (
    SELECT id, id, 0::BIGINT, false, 0::BIGINT FROM source_rows
    UNION ALL
    SELECT origin_id, new_id, if(deletes, moves, moves + 1), deletes, seq
    FROM walk JOIN turns ON old_id = final_id AND since <= arrived AND arrived < seq
    WHERE NOT is_deleted
)
SELECT origin_id, final_id, moves, is_deleted
FROM walk
QUALIFY arrived = max(arrived) OVER (PARTITION BY origin_id)
