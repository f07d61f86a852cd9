-- uses: links
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT src, dst FROM links WHERE table_name <> 'visit_statuses'
), reached AS (
    SELECT year(date AT TIME ZONE 'UTC')::INT AS year,
        unnest(['arc:1:ori:' || sha1(origin), 'arc:1:snp:' || snapshot]) AS node_id
    FROM visit_statuses
    UNION
    SELECT year, dst FROM reached JOIN pairs ON src = node_id
), firsts AS (
    SELECT node_id[7:9] AS kind, min(year) AS year
    FROM reached
    WHERE node_id IS NOT NULL
    GROUP BY node_id
)
SELECT year, kind, count(*) AS new_nodes,
    (sum(count(*)) OVER (PARTITION BY kind ORDER BY year))::BIGINT AS total_nodes
FROM firsts
GROUP BY year, kind
