WITH files AS (
    SELECT DISTINCT target, lower(decode(unhex(
        regexp_extract(hex(name), '^(?:..)+2E((?:3[0-9]|[46][1-9A-F]|[57][0-9A])+)$', 1)
    ))) AS extension
    FROM directory_entries
    WHERE type = 'file'
)
SELECT extension, count(*) AS file_count, count(length) AS sized_count,
    sum(length)::BIGINT AS total_bytes, avg(length) AS mean_bytes, max(length) AS max_bytes
FROM files LEFT JOIN (SELECT DISTINCT sha1_git, length FROM file_contents) ON sha1_git = target
GROUP BY extension
