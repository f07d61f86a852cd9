-- uses: message_fields
WITH partitions AS (
    SELECT export_id, topic, partition_id,
        count(*) FILTER (log_offset < committed_offset) AS done,
        count(*) - done AS to_do,
        max(log_offset) + 1 - greatest(min(log_offset), min(committed_offset)) AS span,
        min(logged_at) FILTER ((log_offset < committed_offset) IS NOT TRUE) AS oldest
    FROM journal_messages
    CROSS JOIN (SELECT DISTINCT export_id FROM consumer_offsets)
    LEFT JOIN consumer_offsets USING (export_id, topic, partition_id)
    WHERE topic IN (SELECT topic FROM message_fields)
    GROUP BY export_id, topic, partition_id
)
SELECT export_id, topic, sum(done)::BIGINT AS messages_done, sum(to_do)::BIGINT AS messages_left,
    count(*) FILTER (to_do > 0) AS partitions_left,
    sum(IF(to_do > 0, span, 0))::BIGINT AS offsets_left, min(oldest) AS oldest_left
FROM partitions
GROUP BY ALL
