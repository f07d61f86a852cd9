-- uses: status_messages, masked_nodes
SELECT DISTINCT ON (origin) origin, visit, date, status, snapshot
FROM (FROM visit_statuses UNION ALL BY NAME FROM status_messages)
WHERE 'arc:1:ori:' || sha1(origin) NOT IN (FROM masked_nodes)
ORDER BY date DESC, visit DESC, partition_id NULLS FIRST, log_offset
