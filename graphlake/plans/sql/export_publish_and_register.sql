-- uses: kept_messages, export_table_names
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count
FROM export_table_names
LEFT JOIN (SELECT unnest(table_rows, recursive := true) FROM kept_messages) USING (table_name)
GROUP BY table_name
