-- uses: nodes, links
WITH degrees AS (
    SELECT node_id, 'in' AS direction, count(DISTINCT src) AS degree
    FROM nodes LEFT JOIN links ON dst = node_id GROUP BY node_id
    UNION ALL
    SELECT node_id, 'out', count(DISTINCT dst)
    FROM nodes LEFT JOIN links ON src = node_id GROUP BY node_id
)
SELECT node_id[7:9] AS kind, direction, degree, count(*) AS node_count FROM degrees GROUP BY ALL
