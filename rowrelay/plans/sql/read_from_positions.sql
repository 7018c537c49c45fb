-- The records at or above each sink's saved position.
WITH positions AS (
    SELECT sink, topic, partition_no, arg_max(end_offset, batch_id) AS committed_offset
    FROM sink_checkpoints
    WHERE committed_at IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT sink, topic, partition_no, offset_no, timezone('UTC', msg_ts) AS msg_ts,
       CAST(octet_length(msg_value) AS INT) AS value_bytes
FROM (SELECT DISTINCT sink, topic FROM sink_checkpoints)
JOIN topic_records USING (topic)
LEFT JOIN positions USING (sink, topic, partition_no)
WHERE committed_offset IS NULL OR offset_no >= committed_offset
