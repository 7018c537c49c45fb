-- The fields that each update changed.
WITH updates AS (
    SELECT DISTINCT partition_no, offset_no, before, after
    FROM change_events
    WHERE op = 'u' AND before.id IS NOT NULL AND after.id IS NOT NULL
), fields (partition_no, offset_no, field_name, old_value, new_value) AS (
    SELECT partition_no, offset_no, 'id', CAST(before.id AS VARCHAR), CAST(after.id AS VARCHAR) FROM updates
    UNION ALL
    SELECT partition_no, offset_no, 'name', before.name, after.name FROM updates
    UNION ALL
    SELECT partition_no, offset_no, 'kategory', before.kategory, after.kategory FROM updates
)
SELECT * FROM fields WHERE old_value IS DISTINCT FROM new_value
