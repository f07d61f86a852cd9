-- uses: head_roots, links
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT DISTINCT * FROM directory_entries WHERE type <> 'file'
), folders AS (
    SELECT origin, root AS directory_id, []::VARCHAR[] AS names, [root] AS seen FROM head_roots
    UNION ALL
    SELECT origin, target, names || [lower(hex(name))], seen || [target]
    FROM folders JOIN entries USING (directory_id)
    WHERE type = 'dir' AND NOT list_contains(seen, target)
), history AS MATERIALIZED (
    SELECT DISTINCT src, dst FROM links
    WHERE table_name IN ('snapshot_branches', 'releases', 'revision_history')
), holders AS (
    SELECT target, 'arc:1:rev:' || target AS node_id FROM entries WHERE type = 'rev'
    UNION
    SELECT target, src FROM holders JOIN history ON dst = node_id
), providers AS (
    SELECT target, count(DISTINCT origin) AS n, first(origin ORDER BY date, origin) AS earliest
    FROM holders JOIN visit_statuses ON node_id = 'arc:1:snp:' || snapshot
    GROUP BY target
)
SELECT origin, array_to_string(names || [lower(hex(name))], '2f') AS path, target AS revision_id,
    coalesce(n, 0) AS provider_count, earliest AS first_provider
FROM folders JOIN entries USING (directory_id) LEFT JOIN providers USING (target)
WHERE type = 'rev'
