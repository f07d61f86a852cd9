WITH commits AS (
    SELECT DISTINCT id, author, year(date AT TIME ZONE 'UTC')::INT AS active_year,
        min(active_year) OVER (PARTITION BY author) AS cohort_year
    FROM revisions
    WHERE author IS NOT NULL AND epoch_us(date) > 0 AND active_year < 2025
), cohorts AS (
    SELECT cohort_year, count(DISTINCT author) AS size FROM commits GROUP BY cohort_year
)
SELECT cohort_year, active_year, count(DISTINCT author) AS author_count,
    count(*) AS revision_count, author_count / any_value(size) AS retention
FROM commits JOIN cohorts USING (cohort_year)
GROUP BY cohort_year, active_year
