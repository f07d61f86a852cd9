-- uses: kept_messages
SELECT sha1(body ->> 'url') AS id, body ->> 'url' AS url FROM kept_messages WHERE topic = 'origin'
