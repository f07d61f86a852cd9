-- uses: links
SELECT DISTINCT src AS node_id, dst AS successor, lower(hex(name)) AS name
FROM links JOIN list_lines ON list_name = 'lookup' AND line = src
