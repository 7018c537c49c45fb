-- Each day's transactions, grouped by the lowest one that shared rows connect them to.
WITH RECURSIVE touches AS (
    SELECT DISTINCT timezone('UTC', msg_ts)::DATE AS batch_date, transaction.id AS transaction_id,
           unnest(CASE op WHEN 'c' THEN [after.id] WHEN 'd' THEN [before.id] ELSE [before.id, after.id] END) AS id
    FROM change_events
    WHERE transaction.id IS NOT NULL
      AND ((op = 'c' AND after.id IS NOT NULL)
        OR (op = 'd' AND before.id IS NOT NULL)
        OR (op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL))
), spokes AS (
    SELECT batch_date, transaction_id AS a, min(transaction_id) OVER (PARTITION BY batch_date, id) AS b FROM touches
), links AS (
    SELECT batch_date, a, b FROM spokes UNION SELECT batch_date, b, a FROM spokes
), reach (batch_date, transaction_id, member) AS (
    SELECT batch_date, a, a FROM links
    UNION
    SELECT batch_date, transaction_id, b FROM reach JOIN links USING (batch_date) WHERE a = member
)
SELECT batch_date, transaction_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
