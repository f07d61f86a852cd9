SELECT origin, visit, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT date) AS status_count, arg_max(status, date) AS last_status,
    arg_max(snapshot, date) AS snapshot, arg_max(type, date) AS type
FROM visit_statuses
WHERE origin IN (SELECT line FROM list_lines WHERE list_name = 'origins')
GROUP BY origin, visit
