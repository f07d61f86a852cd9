-- uses: links, nodes, masked_nodes
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT src, dst, dst IN (FROM masked_nodes) AS is_closed FROM links
), affected AS (
    SELECT node_id FROM nodes WHERE node_id IN (FROM masked_nodes)
    UNION
    SELECT dst FROM affected JOIN pairs ON src = node_id
), needed AS (
    SELECT node_id FROM nodes WHERE node_id[7:9] = 'ori' AND node_id NOT IN (FROM masked_nodes)
    UNION
    SELECT dst FROM needed JOIN pairs ON src = node_id WHERE NOT is_closed
)
SELECT node_id, node_id IN (FROM masked_nodes) AS masked FROM (FROM affected EXCEPT FROM needed)
