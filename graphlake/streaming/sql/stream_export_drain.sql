-- uses: kept_messages
SELECT topic, partition_id, msg_key, log_offset,
    len(real_branches) + len(parents) + len(headers) + len(entries) AS relation_rows
FROM kept_messages
