-- uses: status_messages, kept_messages
SELECT origin, visit, date, status, snapshot, type
FROM status_messages SEMI JOIN kept_messages USING (topic, partition_id, log_offset)
