-- Ids at which the replica differs from the source.
WITH counts AS (
    SELECT coalesce(s.id, r.id) AS id,
           count(s.id) > 0 AS in_source,
           count(r.is_copy) AS copies,
           count(*) FILTER (
               WHERE s.id = r.id AND s.name IS NOT DISTINCT FROM r.name AND s.kategory IS NOT DISTINCT FROM r.kategory
           ) AS equal_copies
    FROM source_rows s FULL JOIN (SELECT *, true AS is_copy FROM replica_rows) r ON s.id = r.id
    GROUP BY 1
)
SELECT id,
       CASE WHEN copies = 0 THEN 'missing' WHEN NOT in_source THEN 'left_over'
            WHEN copies > 1 THEN 'duplicated' ELSE 'different' END AS status,
       copies, equal_copies
FROM counts
WHERE copies <> 1 OR equal_copies <> 1
