-- Groups of ids that key changes connect.
WITH RECURSIVE moves AS (
    SELECT before.id AS a, after.id AS b FROM change_events WHERE op = 'u' AND before.id <> after.id
), links AS (
    SELECT a, b FROM moves UNION SELECT b, a FROM moves
), reach (id, member) AS (
    SELECT a, a FROM links
    UNION
    SELECT id, b FROM reach JOIN links ON a = member
)
SELECT id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY id
