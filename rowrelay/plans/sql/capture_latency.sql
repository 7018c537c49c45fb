-- Hourly delays from commit to connector and to topic.
SELECT date_trunc('hour', make_timestamp(epoch_us(msg_ts))) AS hour_start,
       count(*) AS changes,
       avg(ts_ms - source.ts_ms) AS mean_capture_ms,
       avg(epoch_ms(date_trunc('millisecond', timezone('UTC', msg_ts))) - source.ts_ms) AS mean_total_ms,
       max(epoch_ms(date_trunc('millisecond', timezone('UTC', msg_ts))) - source.ts_ms) AS max_total_ms,
       count(*) FILTER (WHERE ts_ms < source.ts_ms) AS clock_skewed
FROM (SELECT DISTINCT * FROM change_events)
WHERE op IN ('c', 'u', 'd') AND ts_ms IS NOT NULL AND source.ts_ms IS NOT NULL
GROUP BY hour_start
