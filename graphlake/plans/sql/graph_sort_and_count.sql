-- uses: links, nodes
SELECT 'edges.count' AS stat, 'all' AS item, count(*) AS n FROM links
UNION ALL SELECT 'nodes.count', 'all', count(*) FROM nodes
UNION ALL SELECT 'labels.count', 'all', count(DISTINCT nullif(name, ''::BLOB)) FROM links
UNION ALL SELECT 'edges.stats', src[7:10] || dst[7:9], count(*) FROM links GROUP BY 2
UNION ALL SELECT 'nodes.stats', node_id[7:9], count(*) FROM nodes GROUP BY 2
