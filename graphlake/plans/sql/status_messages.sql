-- uses: screened_messages
SELECT topic, partition_id, log_offset, logged_at, fault,
    body ->> 'origin' AS origin, (body ->> 'visit')::BIGINT AS visit,
    (body ->> 'date')::TIMESTAMPTZ AS date, body ->> 'status' AS status,
    body ->> 'snapshot' AS snapshot, body ->> 'type' AS type
FROM screened_messages
WHERE topic = 'origin_visit_status'
