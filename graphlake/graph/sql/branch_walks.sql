-- Each branch with every branch on its chain of aliases, up to the first that comes again.
WITH RECURSIVE branches AS (
    SELECT DISTINCT * FROM snapshot_branches
), walks AS (
    SELECT snapshot_id, name, name AS end_name, target, target_type, [name] AS seen FROM branches
    UNION ALL
    SELECT walks.snapshot_id, walks.name, named.name, named.target, named.target_type,
        seen || [named.name]
    FROM walks LEFT JOIN branches AS named
        ON named.snapshot_id = walks.snapshot_id AND lower(hex(named.name)) = walks.target
    WHERE walks.target_type = 'alias'
        AND (named.name IS NULL OR NOT list_contains(seen, named.name))
)
SELECT * EXCLUDE (seen), len(seen) - 1 AS hops FROM walks
