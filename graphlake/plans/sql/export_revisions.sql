-- uses: kept_messages, kept_moments
SELECT body ->> 'id' AS id, lower(hex(from_base64(body ->> 'message'))) AS message,
    sha256(from_base64(body ->> '$.author.fullname')[:32000]) AS author,
    authored.instant AS date, authored.offset_minutes AS date_offset,
    authored.raw_offset AS date_raw_offset_bytes,
    sha256(from_base64(body ->> '$.committer.fullname')[:32000]) AS committer,
    applied.instant AS committer_date, applied.offset_minutes AS committer_offset,
    applied.raw_offset AS committer_date_raw_offset_bytes,
    body ->> 'directory' AS directory, body ->> 'type' AS type,
    lower(hex(from_base64(body ->> 'raw_manifest'))) AS raw_manifest
FROM kept_messages
LEFT JOIN (FROM kept_moments WHERE field = 'date') AS authored
    USING (topic, partition_id, log_offset)
LEFT JOIN (FROM kept_moments WHERE field = 'committer_date') AS applied
    USING (topic, partition_id, log_offset)
WHERE topic = 'revision'
