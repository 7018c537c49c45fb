-- The first twenty records of the drafts topic.
SELECT DISTINCT hex(msg_key) AS key_hex, hex(msg_value) AS value_hex, topic, partition_no, offset_no,
       timezone('UTC', msg_ts) AS msg_ts, ts_type
FROM topic_records
WHERE topic = 'cdc.lab..shop.dbo.drafts'
ORDER BY partition_no, offset_no
LIMIT 20
