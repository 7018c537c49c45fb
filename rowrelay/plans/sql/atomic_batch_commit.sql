-- The keyed table after each day's batch, compared with the table before it.
WITH days AS (
    SELECT batch_date, row_number() OVER (ORDER BY batch_date) AS batch
    FROM (SELECT DISTINCT timezone('UTC', msg_ts)::DATE AS batch_date FROM change_events)
), steps AS (
    SELECT CASE WHEN op IN ('u', 'd') THEN before.id ELSE after.id END AS id,
           batch, row_number() OVER (ORDER BY batch, partition_no, offset_no) AS seq,
           op, struct_pack(name := after.name, kategory := after.kategory) AS content
    FROM change_events JOIN days ON batch_date = timezone('UTC', msg_ts)::DATE
    WHERE (op = 'c' AND after.id IS NOT NULL)
       OR (op = 'd' AND before.id IS NOT NULL)
       OR (op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL)
    UNION ALL
    SELECT id, 0, 0, 'c', struct_pack(name, kategory) FROM source_rows
), versions AS (
    SELECT version, id, arg_max(content, seq) AS content
    FROM (SELECT *, unnest(generate_series(batch, (SELECT count(*) FROM days))) AS version FROM steps)
    GROUP BY version, id
    HAVING arg_max(op, seq) FILTER (WHERE op <> 'u') = 'c'
), compared AS (
    SELECT batch, earlier, later
    FROM (SELECT version + 1 AS batch, id, content AS earlier FROM versions)
    FULL JOIN (SELECT version AS batch, id, content AS later FROM versions) USING (batch, id)
)
SELECT batch_date,
       count(later) AS row_count,
       count(later) FILTER (WHERE earlier IS NULL) AS added,
       count(earlier) FILTER (WHERE later IS NULL) AS removed,
       count(later) FILTER (WHERE earlier IS NOT NULL AND earlier IS DISTINCT FROM later) AS changed
FROM days LEFT JOIN compared USING (batch)
GROUP BY batch_date
