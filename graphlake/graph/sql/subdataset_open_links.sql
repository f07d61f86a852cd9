-- uses: links, owned_rows
WITH listed AS (SELECT line FROM list_lines WHERE list_name = 'subset')
SELECT dst AS node_id, count(DISTINCT src) AS referrer_count,
    dst IN (SELECT src FROM owned_rows) AS stored
FROM links
WHERE src IN (FROM listed) AND dst NOT IN (FROM listed)
GROUP BY dst
