-- uses: links
SELECT DISTINCT dst AS node_id, src AS predecessor, lower(hex(name)) AS name
FROM links JOIN list_lines ON list_name = 'lookup' AND line = dst
