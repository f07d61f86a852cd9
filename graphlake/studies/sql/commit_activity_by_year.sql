WITH commits AS (
    SELECT id, author, count(DISTINCT parent_rank) AS parents,
        (date AT TIME ZONE 'UTC') + to_minutes(coalesce(date_offset, 0)) AS local_time
    FROM revisions LEFT JOIN revision_history USING (id)
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT year(local_time)::INT AS year, count(*) AS revision_count,
    count(DISTINCT author) AS author_count, count(*) FILTER (parents >= 2) AS merge_count,
    avg(parents) AS mean_parents, avg((isodow(local_time) >= 6)::INT) AS weekend_share
FROM commits
GROUP BY ALL
