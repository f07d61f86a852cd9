-- uses: kept_messages, kept_moments
SELECT body ->> 'id' AS id, lower(hex(from_base64(body ->> 'name'))) AS name,
    lower(hex(from_base64(body ->> 'message'))) AS message,
    body ->> 'target' AS target, body ->> 'target_type' AS target_type,
    sha256(from_base64(body ->> '$.author.fullname')[:32000]) AS author,
    instant AS date, offset_minutes AS date_offset, raw_offset AS date_raw_offset_bytes,
    lower(hex(from_base64(body ->> 'raw_manifest'))) AS raw_manifest
FROM kept_messages LEFT JOIN kept_moments USING (topic, partition_id, log_offset)
WHERE topic = 'release'
