-- The last record of each key, unless it is a tombstone.
SELECT topic, partition_no, offset_no, timezone('UTC', msg_ts) AS msg_ts,
       hex(msg_key) AS key_hex, hex(msg_value) AS value_hex
FROM topic_records
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, partition_no, msg_key ORDER BY offset_no DESC) = 1
    AND msg_value IS NOT NULL
