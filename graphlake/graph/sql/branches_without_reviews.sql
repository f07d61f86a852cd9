-- uses: branch_ends
SELECT snapshot_id, lower(hex(name)) AS name, target, target_type
FROM snapshot_branches LEFT JOIN branch_ends USING (snapshot_id, name)
WHERE end_name IS NULL OR end_name::VARCHAR NOT LIKE 'refs/%'
    OR end_name::VARCHAR SIMILAR TO 'refs/(heads|tags).*'
