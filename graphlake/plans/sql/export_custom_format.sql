-- uses: kept_messages, message_fields
WITH counted AS (
    SELECT topic, count(body) AS kept,
        count(body ->> 'message') - count(try(decode(from_base64(body ->> 'message'))))
            AS unreadable
    FROM (SELECT DISTINCT topic FROM message_fields) LEFT JOIN kept_messages USING (topic)
    GROUP BY topic
)
SELECT 'orc' AS format_name, topic, kept AS written_count, 0 AS failed_count FROM counted
UNION ALL
SELECT 'notes', topic, kept - unreadable, unreadable
FROM counted
WHERE topic IN ('release', 'revision')
