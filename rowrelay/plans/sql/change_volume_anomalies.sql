-- Each hour's record count against the median and median deviation of its peers.
WITH counted AS (
    SELECT topic, date_trunc('hour', make_timestamp(epoch_us(msg_ts))) AS hour_start, count(*) AS records
    FROM (SELECT DISTINCT * FROM topic_records)
    GROUP BY ALL
), calendar AS (
    SELECT topic, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM counted
    GROUP BY topic
), centred AS (
    SELECT topic, hour_start, coalesce(records, 0) AS records,
           median(coalesce(records, 0)) OVER (PARTITION BY topic, hour(hour_start), isodow(hour_start) > 5) AS typical
    FROM calendar LEFT JOIN counted USING (topic, hour_start)
), scaled AS (
    SELECT *, median(abs(records - typical)) OVER (PARTITION BY topic, hour(hour_start), isodow(hour_start) > 5) AS spread
    FROM centred
)
SELECT *,
       CASE WHEN records - typical > 5 * greatest(spread, 1) THEN 'high'
            WHEN typical - records > 5 * greatest(spread, 1) THEN 'low' ELSE 'normal' END AS verdict
FROM scaled
