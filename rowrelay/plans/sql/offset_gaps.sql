-- Runs of absent offsets between retained records.
WITH records AS (SELECT DISTINCT * REPLACE (timezone('UTC', msg_ts) AS msg_ts) FROM topic_records)
SELECT topic, partition_no,
       lag(offset_no) OVER log + 1 AS first_missing,
       offset_no - 1 AS last_missing,
       offset_no - lag(offset_no) OVER log - 1 AS missing,
       lag(msg_ts) OVER log AS ts_before,
       msg_ts AS ts_after
FROM records
WINDOW log AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY missing > 0
