-- uses: kept_messages
SELECT body ->> 'sha1' AS sha1, body ->> 'sha1_git' AS sha1_git, body ->> 'sha256' AS sha256,
    body ->> 'blake2s256' AS blake2s256, (body ->> 'length')::BIGINT AS length,
    body ->> 'status' AS status, body ->> 'reason' AS reason
FROM kept_messages
WHERE topic = 'skipped_content'
