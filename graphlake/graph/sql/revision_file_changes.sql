-- uses: tree_files
WITH compared AS (
    SELECT DISTINCT child.id, child.directory AS new_root, parent.directory AS old_root
    FROM revisions AS child
    LEFT JOIN revision_history AS history ON history.id = child.id AND parent_rank = 0
    LEFT JOIN revisions AS parent ON parent.id = parent_id
    WHERE parent_id IS NULL OR parent.id IS NOT NULL
)
SELECT id AS revision_id, array_to_string(names, '2f') AS path,
    CASE
        WHEN earlier.target IS NULL THEN 'added'
        WHEN later.target IS NULL THEN 'removed'
        WHEN earlier.target <> later.target THEN 'modified'
        WHEN earlier.perms <> later.perms THEN 'mode'
    END AS change,
    earlier.target AS old_target, later.target AS new_target
FROM (FROM compared JOIN tree_files ON root = old_root) AS earlier
FULL JOIN (FROM compared JOIN tree_files ON root = new_root) AS later USING (id, names)
WHERE change IS NOT NULL
