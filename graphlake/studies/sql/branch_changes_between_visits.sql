-- uses: full_visits
WITH steps AS (FROM full_visits WHERE place > 1)
SELECT DISTINCT origin, visit, date, lower(hex(name)) AS name,
    CASE
        WHEN earlier.target IS NULL THEN 'created'
        WHEN later.target IS NULL THEN 'deleted'
        WHEN earlier.target <> later.target OR earlier.target_type <> later.target_type THEN 'moved'
    END AS change,
    earlier.target AS old_target, later.target AS new_target
FROM (FROM steps JOIN snapshot_branches ON snapshot_id = snapshot_before) AS earlier
FULL JOIN (FROM steps JOIN snapshot_branches ON snapshot_id = snapshot) AS later
    USING (origin, visit, date, name)
WHERE change IS NOT NULL
