WITH RECURSIVE entries AS MATERIALIZED (
    SELECT DISTINCT * FROM directory_entries
), paths AS (
    SELECT DISTINCT directory_id AS root, directory_id, [directory_id] AS seen FROM entries
    UNION ALL
    SELECT root, target, seen || [target]
    FROM paths JOIN entries USING (directory_id)
    WHERE type = 'dir' AND NOT list_contains(seen, target)
), totals AS (
    SELECT root, bool_or(type = 'dir' AND list_contains(seen, target)) AS loops,
        count(*) FILTER (type = 'file') AS files,
        coalesce(sum(length) FILTER (type = 'file'), 0)::BIGINT AS bytes,
        max(len(seen))::INT AS levels
    FROM paths JOIN entries USING (directory_id)
    LEFT JOIN (SELECT DISTINCT sha1_git, length FROM file_contents) ON sha1_git = target
    GROUP BY root
)
SELECT root AS directory_id, IF(loops, NULL, files) AS file_count,
    IF(loops, NULL, bytes) AS total_bytes, IF(loops, NULL, levels) AS depth
FROM totals
