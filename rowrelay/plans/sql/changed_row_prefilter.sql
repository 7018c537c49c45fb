-- The source ids that each day's changes touch.
SELECT DISTINCT batch_date, id
FROM (
    SELECT CAST(make_timestamp(epoch_us(msg_ts)) AS DATE) AS batch_date, unnest([before.id, after.id]) AS id
    FROM change_events
    WHERE op IN ('c', 'u', 'd')
)
JOIN source_rows USING (id)
