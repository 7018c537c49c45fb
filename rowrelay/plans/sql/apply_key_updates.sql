-- Each id of the replica, followed from move to move, with the last update that it met.
WITH RECURSIVE updates AS (
    SELECT before.id AS old_id, after AS image, row_number() OVER (ORDER BY partition_no, offset_no) AS seq
    FROM (SELECT DISTINCT * FROM change_events)
    WHERE op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL
), lasting AS (
    SELECT * FROM updates QUALIFY old_id <> image.id OR seq = max(seq) OVER (PARTITION BY old_id)
), turns AS (
    SELECT *, lag(seq, 1, 0) OVER (PARTITION BY old_id ORDER BY seq) AS since FROM lasting
), walk (origin_id, current_id, written, arrived) AS (
    SELECT DISTINCT id, id, NULL::STRUCT(id BIGINT, name TEXT, kategory TEXT), 0::BIGINT FROM replica_rows
    UNION ALL
    SELECT origin_id, image.id, image, seq
    FROM walk JOIN turns ON old_id = current_id AND since <= arrived AND arrived < seq
)
SELECT r.id AS origin_id,
       coalesce(written.id, r.id) AS id,
       if(written IS NULL, r.name, written.name) AS name,
       if(written IS NULL, r.kategory, written.kategory) AS kategory
FROM replica_rows r
LEFT JOIN (SELECT origin_id AS id, arg_max(written, arrived) AS written FROM walk GROUP BY origin_id) USING (id)
