-- uses: origin_revisions
SELECT origin, count(DISTINCT id) AS revision_count,
    count(DISTINCT revision_id) - revision_count AS missing_count,
    count(DISTINCT author) AS author_count,
    min(committer_date) AS first_commit, max(committer_date) AS last_commit
FROM (SELECT DISTINCT origin FROM visit_statuses)
LEFT JOIN origin_revisions USING (origin)
LEFT JOIN revisions ON id = revision_id
GROUP BY origin
