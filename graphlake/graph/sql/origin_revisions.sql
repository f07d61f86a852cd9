-- uses: links
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT src, dst FROM links WHERE table_name NOT IN ('revisions', 'directory_entries')
), reached AS (
    SELECT origin, 'arc:1:ori:' || sha1(origin) AS node_id FROM visit_statuses
    UNION
    SELECT origin, dst FROM reached JOIN pairs ON src = node_id
)
SELECT origin, node_id[11:] AS revision_id FROM reached WHERE node_id[7:9] = 'rev'
