-- uses: nodes, links
WITH RECURSIVE pairs AS (
    SELECT *, count(*) OVER (PARTITION BY src) AS degree FROM (SELECT DISTINCT src, dst FROM links)
), flows AS MATERIALIZED (
    SELECT src, dst, 1 / degree AS share, false AS is_sink FROM pairs
    UNION ALL
    SELECT node_id, node_id, 0, node_id NOT IN (SELECT src FROM pairs) FROM nodes
), scores AS (
    SELECT 0 AS iteration, node_id, 1 / count(*) OVER () AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, dst,
        0.15 / count(*) OVER () + 0.85 * (inflow + sum(sunk) OVER () / count(*) OVER ())
    FROM (
        SELECT iteration, dst, sum(score * share) AS inflow, sum(IF(is_sink, score, 0)) AS sunk
        FROM scores JOIN flows ON src = node_id
        WHERE iteration < 10
        GROUP BY ALL
    )
)
SELECT node_id, score FROM scores WHERE iteration = 10
