-- uses: owned_rows, masked_nodes, dataset_table_names
WITH marked AS (
    SELECT table_name, src IN (FROM masked_nodes) AS goes, dst IN (FROM masked_nodes) AS points
    FROM owned_rows
)
SELECT table_name, count(*) FILTER (goes) AS rows_removed, count(*) FILTER (NOT goes) AS rows_left,
    count(*) FILTER (NOT goes AND points) AS links_to_masked
FROM dataset_table_names LEFT JOIN marked USING (table_name)
GROUP BY table_name
