SELECT *, row_number() OVER in_order AS place, lag(snapshot) OVER in_order AS snapshot_before
FROM (SELECT DISTINCT * FROM visit_statuses WHERE status = 'full' AND snapshot IS NOT NULL)
WINDOW in_order AS (PARTITION BY origin ORDER BY date, visit)
