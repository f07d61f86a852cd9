-- uses: message_fields, screened_messages, kept_messages
SELECT message.topic, message.partition_id, message.log_offset,
    CASE
        WHEN message.topic NOT IN (SELECT topic FROM message_fields) THEN 'unknown_topic'
        WHEN screened.body IS NULL THEN 'ill_formed'
        ELSE coalesce(screened.fault, IF(kept.log_offset = message.log_offset, 'kept', 'duplicate'))
    END AS outcome,
    IF(screened.body IS NOT NULL AND screened.fault IS NULL, kept.log_offset, NULL) AS kept_offset
FROM journal_messages AS message
LEFT JOIN screened_messages AS screened USING (topic, partition_id, log_offset, msg_key)
LEFT JOIN kept_messages AS kept USING (topic, partition_id, msg_key)
