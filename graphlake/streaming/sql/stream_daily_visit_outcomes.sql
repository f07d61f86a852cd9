-- uses: status_messages
SELECT (date AT TIME ZONE 'UTC')::DATE AS day, status,
    count(DISTINCT (origin, visit)) AS visit_count, count(*) AS message_count,
    count(*) FILTER (logged_at > date + INTERVAL 24 HOURS) AS late_count
FROM status_messages
GROUP BY ALL
