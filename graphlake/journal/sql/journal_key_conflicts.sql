-- uses: well_formed_messages, message_fields
WITH variants AS (
    SELECT topic, partition_id, msg_key, log_offset,
        list(IF(form = 'time', epoch_us(try_cast(body ->> field AS TIMESTAMPTZ))::VARCHAR,
            body ->> field) ORDER BY field) AS variant
    FROM well_formed_messages JOIN message_fields USING (topic)
    WHERE topic IN ('origin_visit', 'origin_visit_status', 'content', 'skipped_content')
    GROUP BY ALL
), compared AS (
    SELECT *, variant IS DISTINCT FROM
        first_value(variant) OVER (PARTITION BY topic, partition_id, msg_key ORDER BY log_offset)
        AS is_lost
    FROM variants
)
SELECT topic, partition_id, msg_key, count(*) AS message_count,
    count(DISTINCT variant) AS variant_count, min(log_offset) AS first_offset,
    count(*) FILTER (is_lost) AS lost_count
FROM compared
GROUP BY ALL
HAVING variant_count > 1
