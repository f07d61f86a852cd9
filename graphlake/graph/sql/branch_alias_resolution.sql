-- uses: branch_walks, branch_ends
WITH aliases AS (
    SELECT snapshot_id, name, bool_or(end_name IS NULL) AS dangles
    FROM branch_walks
    GROUP BY ALL
    HAVING bool_or(target_type = 'alias')
)
SELECT snapshot_id, lower(hex(name)) AS name,
    CASE WHEN dangles THEN 'dangling' WHEN hops IS NULL THEN 'cycle' ELSE 'resolved' END AS outcome,
    lower(hex(end_name)) AS end_name, end_target AS target, end_type AS target_type,
    hops::INT AS hops
FROM aliases LEFT JOIN branch_ends USING (snapshot_id, name)
