SELECT id, directory, count(parent_id) AS parent_count,
    coalesce(string_agg(parent_id, ',' ORDER BY parent_rank), '') AS parents,
    coalesce(['root', 'regular', 'merge'][parent_count + 1], 'octopus') AS shape,
    count(*) FILTER (parent_id NOT IN (SELECT id FROM revisions)) AS missing_parents
FROM (SELECT DISTINCT id, directory FROM revisions)
LEFT JOIN (SELECT DISTINCT * FROM revision_history) USING (id)
GROUP BY id, directory
