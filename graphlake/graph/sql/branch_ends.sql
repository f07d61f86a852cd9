-- uses: branch_walks
SELECT snapshot_id, name, end_name, target AS end_target, target_type AS end_type, hops
FROM branch_walks
WHERE target_type <> 'alias'
