-- uses: owned_rows
SELECT DISTINCT line, CASE
    WHEN line NOT SIMILAR TO 'arc:1:(ori|snp|rel|rev|dir|cnt):[0-9a-f]{40}' THEN 'invalid'
    WHEN line IN (SELECT src FROM owned_rows) THEN 'present'
    ELSE 'absent' END AS verdict
FROM list_lines
WHERE list_name = 'lookup'
