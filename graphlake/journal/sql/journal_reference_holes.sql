-- uses: kept_messages, message_targets, masked_nodes, owned_rows
SELECT node_id, count(DISTINCT owner) AS referrer_count,
    CASE
        WHEN node_id IN (FROM masked_nodes) THEN 'masked'
        WHEN node_id IN (SELECT owner FROM kept_messages) THEN 'skipped'
        ELSE 'absent'
    END AS cause
FROM message_targets
SEMI JOIN kept_messages USING (topic, partition_id, log_offset)
WHERE node_id NOT IN (SELECT src FROM owned_rows)
    AND node_id NOT IN (SELECT owner FROM kept_messages WHERE topic <> 'skipped_content')
GROUP BY node_id
