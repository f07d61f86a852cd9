-- uses: links
WITH RECURSIVE branches AS (
    SELECT 'arc:1:snp:' || snapshot_id AS src, 'arc:1:' || target_type[:3] || ':' || target AS dst
    FROM snapshot_branches
    WHERE target_type IN ('revision', 'release')
), pairs AS (
    FROM branches
    UNION
    SELECT src, dst FROM links
    WHERE table_name IN ('releases', 'revision_history') AND dst[7:9] IN ('rev', 'rel')
        OR table_name = 'visit_statuses' AND dst IN (SELECT src FROM branches)
), both_ways AS MATERIALIZED (
    FROM pairs UNION SELECT dst, src FROM pairs
), origins AS (
    SELECT DISTINCT origin, 'arc:1:ori:' || sha1(origin) AS node_id FROM visit_statuses
), connected AS (
    FROM origins UNION SELECT origin, dst FROM connected JOIN both_ways ON src = node_id
)
SELECT connected.origin, min(origins.origin) AS family, count(*) AS family_size
FROM connected JOIN origins USING (node_id)
GROUP BY ALL
