-- uses: links, nodes
WITH layer AS (
    SELECT node_id FROM nodes WHERE node_id[7:9] IN ('ori', 'snp', 'rel', 'rev')
    UNION
    SELECT dst FROM links WHERE table_name IN ('revisions', 'releases')
)
SELECT src, dst, count(*) AS edge_count
FROM links
WHERE src IN (FROM layer) AND dst IN (FROM layer)
GROUP BY ALL
