-- Records that a sink's committed ranges do not cover exactly once.
WITH records AS (SELECT DISTINCT * FROM topic_records), ranges AS (
    SELECT * FROM sink_checkpoints WHERE committed_at IS NOT NULL
), passed AS (
    SELECT sink, topic, partition_no, offset_no
    FROM (SELECT sink, topic, partition_no, max(end_offset) AS furthest FROM ranges GROUP BY ALL)
    JOIN records USING (topic, partition_no)
    WHERE offset_no < furthest
)
SELECT p.*, count(batch_id) AS deliveries, min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM passed p
LEFT JOIN ranges r ON r.sink = p.sink AND r.topic = p.topic AND r.partition_no = p.partition_no
    AND offset_no >= start_offset AND offset_no < end_offset
GROUP BY ALL
HAVING deliveries <> 1
