-- uses: screened_messages, journal_plan_bounds
SELECT topic, partition_id, log_offset, msg_key, owner AS node_id
FROM screened_messages JOIN journal_plan_bounds USING (topic, partition_id)
WHERE export_id = 'weekly' AND margin_percent = 95 AND log_offset >= lo AND fault IS NULL
QUALIFY log_offset = min(log_offset) OVER (PARTITION BY topic, partition_id, msg_key)
