-- uses: links
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT src, dst FROM links
), holders AS (
    SELECT dst AS node_id, src AS holder
    FROM pairs JOIN list_lines ON list_name = 'lookup' AND line = dst
    UNION
    SELECT node_id, src FROM holders JOIN pairs ON dst = holder
)
SELECT DISTINCT node_id, origin
FROM holders JOIN visit_statuses ON holder = 'arc:1:ori:' || sha1(origin)
