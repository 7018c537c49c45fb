-- Rows that the two replicas hold a different number of times.
SELECT id, name, kategory,
       count(*) FILTER (WHERE in_sql) AS sql_copies,
       count(*) FILTER (WHERE NOT in_sql) AS document_copies
FROM (
    SELECT id, nullif(name, 'None') AS name, nullif(kategory, 'None') AS kategory, true AS in_sql FROM replica_rows
    UNION ALL
    SELECT id, nullif(name, 'None'), nullif(kategory, 'None'), false FROM replica_docs
)
GROUP BY id, name, kategory
HAVING sql_copies <> document_copies
