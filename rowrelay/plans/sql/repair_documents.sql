-- Actions that leave one correct document per source row.
WITH keepers AS (
    SELECT * FROM replica_docs
    WHERE id IN (SELECT id FROM source_rows)
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY id)
)
SELECT CASE WHEN doc_id IS NULL THEN 'insert' ELSE 'update' END AS action, doc_id, s.id, s.name, s.kategory
FROM source_rows s LEFT JOIN keepers k ON s.id = k.id
WHERE doc_id IS NULL OR s.name IS DISTINCT FROM k.name OR s.kategory IS DISTINCT FROM k.kategory
UNION ALL
SELECT 'delete', doc_id, id, NULL, NULL FROM replica_docs WHERE doc_id NOT IN (SELECT doc_id FROM keepers)
