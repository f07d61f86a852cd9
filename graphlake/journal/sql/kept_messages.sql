-- uses: screened_messages
SELECT * FROM screened_messages
WHERE fault IS NULL
QUALIFY log_offset = min(log_offset) OVER (PARTITION BY topic, partition_id, msg_key)
