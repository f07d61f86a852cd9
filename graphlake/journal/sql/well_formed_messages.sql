-- uses: message_fields
WITH parsed AS MATERIALIZED (
    SELECT * EXCLUDE (msg_value), try_cast(msg_value AS JSON) AS body
    FROM journal_messages
    WHERE topic IN (SELECT topic FROM message_fields) AND json_type(body) = 'OBJECT'
), parts AS MATERIALIZED (
    SELECT topic, partition_id, log_offset, part.type, part.atom ->> '$' AS text,
        IF(part.type = 'OBJECT', part.value, NULL) AS holder,
        regexp_replace(regexp_replace(part.fullkey, '\[\d+\]', '[]', 'g'), '"(\w+)"', '\1', 'g')
            AS path
    FROM parsed, json_tree(body) AS part
), faulty AS (
    SELECT topic, partition_id, log_offset
    FROM parts JOIN message_fields USING (topic, path)
    WHERE NOT coalesce(CASE
        WHEN type = 'NULL' THEN NOT required
        WHEN form = 'object' THEN type = 'OBJECT'
        WHEN form = 'list' THEN type = 'ARRAY'
        WHEN form = 'boolean' THEN type = 'BOOLEAN'
        WHEN type IN ('BIGINT', 'UBIGINT') THEN CASE form
            WHEN 'int64' THEN try_cast(text AS BIGINT) IS NOT NULL
            WHEN 'int32' THEN try_cast(text AS INT) IS NOT NULL
            WHEN 'micros' THEN try_cast(text AS INT) BETWEEN 0 AND 999999 END
        WHEN type = 'VARCHAR' THEN CASE form
            WHEN 'text' THEN true
            WHEN 'hex' THEN text SIMILAR TO '([0-9a-f]{2})*'
            WHEN 'bytes' THEN text SIMILAR TO
                '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'
            WHEN 'time' THEN try_cast(text AS TIMESTAMPTZ) IS NOT NULL
                AND text SIMILAR TO '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)' END
    END, false)
    UNION ALL
    SELECT parts.topic, partition_id, log_offset
    FROM parts JOIN message_fields AS listed ON listed.topic = parts.topic AND parent = parts.path
    WHERE type = 'OBJECT' AND required AND json_extract(holder, '/' || field) IS NULL
)
SELECT * FROM parsed ANTI JOIN faulty USING (topic, partition_id, log_offset)
WHERE topic <> 'directory' OR list_has_all(['id', 'entries', 'raw_manifest'], json_keys(body))
