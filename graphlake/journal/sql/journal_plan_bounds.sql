-- uses: message_fields
WITH placed AS (
    SELECT export_id, margin_percent, topic, partition_id, log_offset,
        (greatest(min(log_offset) OVER whole, committed_offset)::HUGEINT * margin_percent // 100)
            ::BIGINT AS lo,
        max(log_offset) OVER whole + 1 AS hi
    FROM journal_messages
    CROSS JOIN (SELECT DISTINCT export_id FROM consumer_offsets)
    CROSS JOIN (VALUES (100), (95)) AS margins(margin_percent)
    LEFT JOIN consumer_offsets USING (export_id, topic, partition_id)
    WHERE topic IN (SELECT topic FROM message_fields)
    WINDOW whole AS (PARTITION BY topic, partition_id)
)
SELECT export_id, margin_percent, topic, partition_id, lo, hi,
    count(*) FILTER (log_offset >= lo) AS message_count
FROM placed
WHERE lo < hi
GROUP BY ALL
