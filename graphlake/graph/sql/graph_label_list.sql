-- uses: graph_edges_from_tables
SELECT label, row_number() OVER (ORDER BY label) - 1 AS position, count(*) AS edge_count
FROM graph_edges_from_tables
WHERE label <> ''
GROUP BY label
