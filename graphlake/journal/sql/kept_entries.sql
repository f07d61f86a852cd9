-- uses: kept_messages
WITH listed AS (
    SELECT partition_id, log_offset, body ->> 'id' AS directory_id,
        from_base64(entry ->> 'name') AS given_name, entry ->> 'type' AS type,
        entry ->> 'target' AS target, (entry ->> 'perms')::INT AS perms
    FROM (SELECT partition_id, log_offset, body, unnest(entries) AS entry FROM kept_messages)
)
SELECT * EXCLUDE (given_name),
    IF(row_number() OVER same_name = 1, given_name, given_name || encode('_' || target[:10]))
        AS name
FROM listed
WINDOW same_name AS (
    PARTITION BY partition_id, log_offset, given_name
    ORDER BY type <> 'rev', type <> 'dir', type <> 'file', type, target, perms
)
