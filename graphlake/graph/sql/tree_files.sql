-- Every file below every directory that a revision, release or branch names.
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT DISTINCT * FROM directory_entries
), roots(root) AS (
    SELECT directory FROM revisions
    UNION SELECT target FROM releases WHERE target_type = 'directory'
    UNION SELECT target FROM snapshot_branches WHERE target_type = 'directory'
), folders AS (
    SELECT root, root AS directory_id, []::VARCHAR[] AS names, [root] AS seen FROM roots
    UNION ALL
    SELECT root, target, names || [lower(hex(name))], seen || [target]
    FROM folders JOIN entries USING (directory_id)
    WHERE type = 'dir' AND NOT list_contains(seen, target)
)
SELECT root, names || [lower(hex(name))] AS names, target, perms
FROM folders JOIN entries USING (directory_id)
WHERE type = 'file'
