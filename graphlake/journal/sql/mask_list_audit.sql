-- uses: owned_rows, screened_messages
WITH lines AS (
    SELECT DISTINCT line,
        translate(
            trim(line, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS cleaned,
        'arc:1:' || nullif(
            regexp_extract(cleaned, ':((ori|snp|rel|rev|dir|cnt):[0-9a-f]{40})$', 1), ''
        ) AS node_id
    FROM list_lines
    WHERE list_name = 'masked'
), counted AS (
    SELECT *, (SELECT count(*) FROM owned_rows WHERE src = node_id) AS row_count,
        (SELECT count(*) FROM screened_messages WHERE owner = node_id) AS message_count
    FROM lines
)
SELECT line, node_id,
    CASE WHEN node_id IS NULL THEN 'unusable' WHEN node_id = line THEN 'exact'
        WHEN node_id = cleaned THEN 'miswritten' ELSE 'foreign_prefix' END AS verdict,
    row_count, message_count,
    row_count + message_count > 0 AND node_id NOT IN (SELECT line FROM lines) AS exposed
FROM counted
