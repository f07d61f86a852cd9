-- uses: kept_messages
SELECT body ->> 'origin' AS origin, (body ->> 'visit')::BIGINT AS visit,
    (body ->> 'date')::TIMESTAMPTZ AS date, body ->> 'type' AS type
FROM kept_messages
WHERE topic = 'origin_visit'
