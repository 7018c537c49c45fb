-- Keys whose records lie in several partitions.
WITH shares AS (
    SELECT topic, msg_key, partition_no, count(DISTINCT offset_no) AS share
    FROM topic_records
    WHERE msg_key IS NOT NULL
    GROUP BY ALL
)
SELECT topic,
       hex(msg_key) AS key_hex,
       count(*) AS partition_count,
       CAST(sum(share) AS BIGINT) AS records,
       first(partition_no ORDER BY share DESC, partition_no) AS main_partition,
       CAST(sum(share) - max(share) AS BIGINT) AS stray_records
FROM shares
GROUP BY topic, msg_key
HAVING count(*) > 1
