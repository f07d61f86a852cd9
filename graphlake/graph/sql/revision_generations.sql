WITH RECURSIVE history AS MATERIALIZED (
    SELECT DISTINCT * FROM revision_history
    WHERE id IN (SELECT id FROM revisions) AND parent_id IN (SELECT id FROM revisions)
), ancestors AS (
    SELECT id, parent_id AS ancestor FROM history
    UNION
    SELECT ancestors.id, parent_id FROM ancestors JOIN history ON history.id = ancestor
), sound AS MATERIALIZED (
    SELECT id FROM revisions
    EXCEPT SELECT id FROM ancestors WHERE ancestor IN (SELECT id FROM ancestors WHERE id = ancestor)
), depths AS (
    SELECT id, 1 AS depth FROM sound ANTI JOIN history USING (id)
    UNION
    SELECT history.id, depth + 1
    FROM history JOIN sound USING (id) JOIN depths ON depths.id = parent_id
), lines AS (
    SELECT id, id AS root FROM sound WHERE id NOT IN (SELECT id FROM history WHERE parent_rank = 0)
    UNION
    SELECT history.id, root
    FROM history JOIN sound USING (id) JOIN lines ON lines.id = parent_id AND parent_rank = 0
)
SELECT id, max(depth) AS generation, any_value(root) AS first_parent_root
FROM revisions LEFT JOIN depths USING (id) LEFT JOIN lines USING (id)
GROUP BY id
