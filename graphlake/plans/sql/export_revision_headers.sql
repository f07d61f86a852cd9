-- uses: kept_messages
SELECT id, lower(hex(from_base64(header ->> 'key'))) AS header_key,
    lower(hex(from_base64(header ->> 'value'))) AS header_value
FROM (SELECT body ->> 'id' AS id, unnest(headers) AS header FROM kept_messages)
