-- Each row's last life: from its last create to the first delete after that, if there is one.
WITH steps AS (
    SELECT CASE WHEN op IN ('u', 'd') THEN before.id ELSE after.id END AS id,
           row_number() OVER (ORDER BY partition_no, offset_no) AS seq, op, after, timezone('UTC', msg_ts) AS sent_at
    FROM (SELECT DISTINCT * FROM change_events)
    WHERE (op = 'c' AND after.id IS NOT NULL)
       OR (op = 'd' AND before.id IS NOT NULL)
       OR (op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL)
    UNION ALL
    SELECT id, 0, 'c', struct_pack(id, name, kategory), NULL FROM source_rows
), since_birth AS (
    SELECT * FROM steps QUALIFY seq >= max(seq) FILTER (WHERE op = 'c') OVER (PARTITION BY id)
), last_life AS (
    SELECT * FROM since_birth QUALIFY seq <= coalesce(min(seq) FILTER (WHERE op = 'd') OVER (PARTITION BY id), seq)
)
SELECT id,
       (arg_max(after, seq) FILTER (WHERE op <> 'd')).name AS name,
       (arg_max(after, seq) FILTER (WHERE op <> 'd')).kategory AS kategory,
       bool_or(op = 'd') AS is_deleted,
       max(sent_at) FILTER (WHERE op = 'd') AS deleted_at
FROM last_life
GROUP BY id
