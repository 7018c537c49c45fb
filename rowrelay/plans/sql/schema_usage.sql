-- Records per topic and schema id of their frames.
WITH framed AS (
    SELECT DISTINCT topic, partition_no, offset_no, timezone('UTC', msg_ts) AS msg_ts,
           CAST('0x0' || substr(hex(msg_value), 3, 8) AS BIGINT) AS schema_id
    FROM topic_records
    WHERE octet_length(msg_value) >= 5 AND starts_with(hex(msg_value), '00')
), used AS (
    SELECT topic, schema_id, count(*) AS records, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
    FROM framed
    GROUP BY ALL
)
SELECT topic, used.schema_id,
       max(v.version) FILTER (WHERE v.schema_id = used.schema_id) AS version,
       coalesce(max(v.version) FILTER (WHERE v.schema_id = used.schema_id) = max(v.version), false) AS is_latest,
       records, first_ts, last_ts
FROM used LEFT JOIN schema_versions v ON v.subject = topic || '-value'
GROUP BY topic, used.schema_id, records, first_ts, last_ts
