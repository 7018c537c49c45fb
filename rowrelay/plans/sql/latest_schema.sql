-- The highest version of each topic's value subject.
WITH latest AS (
    SELECT left(subject, length(subject) - 6) AS topic, version, schema_id, schema_text
    FROM schema_versions
    WHERE ends_with(subject, '-value')
    QUALIFY version = max(version) OVER (PARTITION BY subject)
)
SELECT topic, version, schema_id, schema_text, coalesce(in_use, false) AS has_records
FROM latest FULL JOIN (SELECT DISTINCT topic, true AS in_use FROM topic_records) USING (topic)
