WITH bodies AS (
    SELECT directory_id, count(*) AS entry_count,
        bool_and(perms >= 0 AND target SIMILAR TO '[0-9a-f]{40}') AS is_sound,
        string_agg(hex(encode(printf('%o ', perms))) || hex(name) || '00' || target, ''
            ORDER BY hex(name) || IF(type = 'dir', '2F', ''), octet_length(name)) AS body
    FROM (SELECT DISTINCT * FROM directory_entries)
    GROUP BY directory_id
)
SELECT directory_id, entry_count,
    sha1(encode('tree ' || length(body) // 2) || unhex('00' || IF(is_sound, body, NULL)))
        AS computed_id,
    computed_id IS NOT DISTINCT FROM directory_id AS intact
FROM bodies
