WITH visits AS (
    SELECT origin, min(date) AS started, arg_max(status, date) AS outcome,
        (epoch_us(max(date)) - epoch_us(min(date))) / 1e6 AS seconds
    FROM visit_statuses
    GROUP BY origin, visit
)
SELECT translate(regexp_extract(origin, '://(?:[^/]*@)?([^/:]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    year(started AT TIME ZONE 'UTC')::INT AS year,
    count(*) AS visit_count, count(DISTINCT origin) AS origin_count,
    count(*) FILTER (outcome = 'full') AS full_count,
    count(*) FILTER (outcome IN ('failed', 'not_found')) AS failed_count,
    count(*) FILTER (outcome IN ('created', 'ongoing')) AS open_count,
    avg(seconds) FILTER (outcome = 'full') AS mean_full_seconds
FROM visits
GROUP BY ALL
