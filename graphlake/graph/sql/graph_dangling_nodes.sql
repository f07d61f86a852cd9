-- uses: links, owned_rows
SELECT dst AS node_id, count(*) AS edge_count, count(DISTINCT src) AS referrer_count,
    min(src) AS first_referrer
FROM links
WHERE dst NOT IN (SELECT src FROM owned_rows)
GROUP BY dst
