-- uses: kept_messages, listed_hashes
WITH exported AS (
    SELECT owner[11:] AS hash, body ->> 'message' AS message, unnest(table_rows, recursive := true)
    FROM kept_messages
)
SELECT table_name, hash, sum(n)::BIGINT AS row_count
FROM exported JOIN listed_hashes USING (hash)
WHERE n > 0 AND table_name <> 'revision_extra_headers'
    AND IF(table_name IN ('revision', 'release'), octet_length(from_base64(message)) < 100000, true)
GROUP BY ALL
