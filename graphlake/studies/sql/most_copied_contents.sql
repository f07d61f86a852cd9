WITH files AS (
    SELECT *, count(*) OVER (PARTITION BY target, name) AS uses
    FROM (SELECT DISTINCT * FROM directory_entries WHERE type = 'file')
), copies AS (
    SELECT target AS sha1_git, count(DISTINCT directory_id) AS directory_count,
        count(DISTINCT name) AS name_count,
        lower(hex(first(name ORDER BY uses DESC, name))) AS usual_name
    FROM files
    GROUP BY target
)
SELECT (row_number() OVER (ORDER BY directory_count DESC, sha1_git))::INT AS position, *
FROM copies LEFT JOIN (SELECT DISTINCT sha1_git, length FROM file_contents) USING (sha1_git)
QUALIFY position <= 1000
