-- The lowest offset of each partition that was sent from the day on, or else the end of the log.
SELECT topic, partition_no,
       coalesce(min(offset_no) FILTER (WHERE timezone('UTC', msg_ts) >= TIMESTAMP '2024-03-25'),
                max(offset_no) + 1) AS start_offset,
       max(offset_no) + 1 AS log_end
FROM topic_records
GROUP BY topic, partition_no
