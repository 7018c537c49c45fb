-- Schema id and payload of every key and value.
SELECT DISTINCT
    topic, partition_no, offset_no,
    CAST(CAST('0x0' || substr(hex(msg_key), 3, 8) AS BIGINT) AS VARCHAR) AS key_schema_id,
    substr(hex(msg_key), 11) AS key_payload_hex,
    CAST(CAST('0x0' || substr(hex(msg_value), 3, 8) AS BIGINT) AS VARCHAR) AS value_schema_id,
    substr(hex(msg_value), 11) AS value_payload_hex
FROM topic_records
