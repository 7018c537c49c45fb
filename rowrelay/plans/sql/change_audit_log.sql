-- One entry per create, update and delete.
SELECT DISTINCT
    partition_no, offset_no, timezone('UTC', msg_ts) AS msg_ts,
    CASE op WHEN 'c' THEN 'written' WHEN 'u' THEN 'updated' ELSE 'deleted' END AS action,
    CASE op WHEN 'c' THEN after.id ELSE before.id END AS match_id,
    CASE op WHEN 'd' THEN before.id ELSE after.id END AS id,
    CASE op WHEN 'd' THEN before.name ELSE after.name END AS name,
    CASE op WHEN 'd' THEN before.kategory ELSE after.kategory END AS kategory
FROM change_events
WHERE op IN ('c', 'u', 'd')
