-- uses: full_visits
WITH runs AS (
    SELECT origin, snapshot, min(place) AS first_place, min(date) AS valid_from,
        max(date) AS last_seen, count(*) AS sighting_count
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY origin, snapshot ORDER BY place) AS run
        FROM full_visits
    )
    GROUP BY origin, snapshot, run
)
SELECT origin, row_number() OVER in_order AS period_no, snapshot, valid_from,
    lead(valid_from) OVER in_order AS valid_to, last_seen, sighting_count
FROM runs
WINDOW in_order AS (PARTITION BY origin ORDER BY first_place)
