-- uses: kept_messages, kept_entries
SELECT id AS directory_id, raw_manifest, lower(hex(name)) AS name, type, target, perms
FROM (
    SELECT partition_id, log_offset, body ->> 'id' AS id,
        lower(hex(from_base64(body ->> 'raw_manifest'))) AS raw_manifest
    FROM kept_messages
    WHERE topic = 'directory'
)
LEFT JOIN kept_entries USING (partition_id, log_offset)
