-- uses: owned_rows, links, dataset_table_names
WITH RECURSIVE chosen AS (
    SELECT url FROM origin_rankings
    WHERE score IS NOT NULL
    GROUP BY site, url
    QUALIFY row_number() OVER (PARTITION BY site ORDER BY max(score) DESC, url)
        <= CASE site WHEN 'hub' THEN 900 WHEN 'distro' THEN 100 END
), pairs AS MATERIALIZED (
    SELECT DISTINCT src, dst FROM links
), reached AS (
    SELECT 'arc:1:ori:' || sha1(url) AS node_id FROM chosen
    UNION
    SELECT dst FROM reached JOIN pairs ON src = node_id
)
SELECT table_name, count(src) AS row_count, count(DISTINCT src) AS owner_count
FROM dataset_table_names
LEFT JOIN (FROM owned_rows WHERE message_fits AND src IN (FROM reached)) USING (table_name)
GROUP BY table_name
