-- uses: links
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT src, dst FROM links
), reached(node_id, distance) USING KEY (node_id) AS (
    SELECT DISTINCT 'arc:1:ori:' || sha1(origin), 0
    FROM visit_statuses JOIN list_lines ON list_name = 'origins' AND line = origin
    UNION ALL
    SELECT DISTINCT dst, distance + 1
    FROM reached JOIN pairs ON src = node_id
    WHERE dst NOT IN (SELECT node_id FROM recurring.reached)
)
SELECT * FROM reached
