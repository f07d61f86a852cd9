-- uses: kept_messages
WITH moments AS (
    SELECT topic, partition_id, log_offset, field, body -> field AS moment,
        (moment ->> '$.timestamp.seconds')::BIGINT AS seconds,
        coalesce((moment ->> 'offset')::BIGINT, 0) AS minutes,
        minutes < 0 OR (minutes = 0 AND (moment ->> 'negative_utc') = 'true') AS negative,
        coalesce(
            from_base64(moment ->> 'offset_bytes'),
            encode(printf('%s%02d%02d', IF(negative, '-', '+'),
                abs(minutes) // 60, abs(minutes) % 60))
        ) AS raw,
        raw::VARCHAR AS text
    FROM kept_messages, (VALUES ('date'), ('committer_date')) AS fields(field)
    WHERE topic = 'revision' OR (topic = 'release' AND field = 'date')
)
SELECT topic, partition_id, log_offset, field,
    make_timestamptz(IF(seconds BETWEEN -62135596800 AND 253402300799,
        seconds * 1000000 + (moment ->> '$.timestamp.microseconds')::BIGINT, 0)) AS instant,
    IF(text SIMILAR TO '[+-]\d{4}',
        (text[1] || '1')::INT * (60 * text[2:3]::INT + text[4:5]::INT), 0) AS offset_minutes,
    lower(hex(raw)) AS raw_offset
FROM moments
WHERE seconds IS NOT NULL
