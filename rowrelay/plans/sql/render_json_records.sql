-- Each row as one compact JSON object.
SELECT id, json_object('id', id, 'name', name, 'kategory', kategory)::TEXT AS json_text FROM source_rows
