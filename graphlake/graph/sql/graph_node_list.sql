-- uses: nodes, owned_rows
SELECT node_id, node_id[7:9] AS kind, node_id IN (SELECT src FROM owned_rows) AS stored,
    row_number() OVER (ORDER BY node_id) - 1 AS position
FROM nodes
