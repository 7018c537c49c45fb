-- Size of each topic and day of the archive.
SELECT topic,
       CAST(make_timestamp(epoch_us(msg_ts)) AS DATE) AS msg_date,
       count(*) AS records,
       count(*) - count(msg_value) AS tombstones,
       CAST(coalesce(sum(octet_length(msg_key)), 0) AS BIGINT) AS key_bytes,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes
FROM (SELECT DISTINCT * FROM topic_records)
GROUP BY ALL
