-- Size, spread and gaps of each source transaction.
SELECT "transaction".id AS transaction_id,
       count(*) AS records,
       count(DISTINCT place) AS changes,
       coalesce(list(DISTINCT place ORDER BY place) FILTER (WHERE place IS NOT NULL)
                <> range(1, count(DISTINCT place) + 1), false) AS has_gap,
       count(DISTINCT partition_no) AS partition_count,
       timezone('UTC', min(msg_ts)) AS first_ts,
       timezone('UTC', max(msg_ts)) AS last_ts
FROM (SELECT DISTINCT *, "transaction".data_collection_order AS place FROM change_events)
WHERE "transaction".id IS NOT NULL
GROUP BY transaction_id
