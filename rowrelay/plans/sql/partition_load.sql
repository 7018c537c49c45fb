-- Size and key skew of each partition.
WITH records AS (SELECT DISTINCT * FROM topic_records), sizes AS (
    SELECT topic, partition_no,
           count(*) AS records,
           count(*) - count(msg_value) AS tombstones,
           CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes,
           min(offset_no) AS first_offset,
           max(offset_no) AS last_offset,
           count(DISTINCT msg_key) AS distinct_keys
    FROM records
    GROUP BY ALL
), busiest AS (
    SELECT topic, partition_no, msg_key, count(*) AS share
    FROM records
    WHERE msg_key IS NOT NULL
    GROUP BY topic, partition_no, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY count(*) DESC, msg_key) = 1
)
SELECT sizes.*, hex(msg_key) AS top_key_hex, coalesce(share, 0) AS top_key_records
FROM sizes LEFT JOIN busiest USING (topic, partition_no)
