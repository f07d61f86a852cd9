-- uses: kept_messages
SELECT contents.*, lower(hex(data)) AS data
FROM (
    SELECT body ->> 'sha1' AS sha1, body ->> 'sha1_git' AS sha1_git, body ->> 'sha256' AS sha256,
        body ->> 'blake2s256' AS blake2s256, (body ->> 'length')::BIGINT AS length,
        body ->> 'status' AS status
    FROM kept_messages
    WHERE topic = 'content'
) AS contents
LEFT JOIN blob_store USING (sha1)
