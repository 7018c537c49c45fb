-- How many records each sink has yet to read, per partition.
WITH records AS (SELECT DISTINCT * REPLACE (timezone('UTC', msg_ts) AS msg_ts) FROM topic_records), positions AS (
    SELECT sink, topic, partition_no, arg_max(end_offset, batch_id) AS committed_offset
    FROM sink_checkpoints
    WHERE committed_at IS NOT NULL
    GROUP BY ALL
)
SELECT sink, topic, partition_no, committed_offset,
       max(offset_no) + 1 AS log_end,
       count(*) FILTER (WHERE committed_offset IS NULL OR offset_no >= committed_offset) AS pending,
       min(msg_ts) FILTER (WHERE committed_offset IS NULL OR offset_no >= committed_offset) AS oldest_pending
FROM (SELECT DISTINCT sink, topic FROM sink_checkpoints)
JOIN records USING (topic)
LEFT JOIN positions USING (sink, topic, partition_no)
GROUP BY sink, topic, partition_no, committed_offset
